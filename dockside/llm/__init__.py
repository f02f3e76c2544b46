"""Training-data operators over document and embedding tables.

Each module holds one operator with a general DataFrame interface;
``queries`` applies them to whole tables of a folder.
"""
