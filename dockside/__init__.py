"""dockside: fulfillment reporting on Spark.

Delivery performance, stock risk, forecast accuracy and warehouse capacity
reports over order, stock snapshot and forecast feeds, written as lazy
DataFrame operators that Catalyst plans and Spark runs at cluster scale.
"""

__version__ = "0.1.0"
