"""Every row of one table with every row of another, without a nested loop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Parameters that a row meets in one block.
BLOCK = 1000


def every_pair(rows: DataFrame, parameters: DataFrame) -> DataFrame:
    """All pairs of ``rows`` and the usually fewer ``parameters``.

    Both sides are dealt to as many blocks as the parameters fill, and an
    equi-join makes the pairs of each two blocks. So a few parameters copy no row
    and Spark sends them to every task. Where they are too many for that, the
    number of join keys grows with the square of theirs, and no task gets a
    whole side.
    """
    n = parameters.agg(F.greatest(F.lit(1), F.ceil(F.count("*") / BLOCK)).cast("int")).scalar()

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        return (df.withColumn("_blocks", n)
                .withColumn(own, F.pmod(F.xxhash64(*df.columns), F.col("_blocks")))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
                .drop("_blocks"))

    return dealt(rows, "_row_block", "_block").join(
        dealt(parameters, "_block", "_row_block"), ["_row_block", "_block"]).drop("_row_block", "_block")
