"""driftload: schema-evolving ingestion of JSON event streams into analytic tables, on Spark.

Records arrive as opaque payload bytes (from a sharded record stream or archived JSON-lines
files). The library decodes them, screens out payloads that cannot be loaded, parses the rest
into Spark's VARIANT type, flattens the chosen nested attributes into one column per leaf,
upper-cases the names, grows the destination table by any new columns (as VARIANT) and appends
the rows by column name. The same functions work on a batch DataFrame and inside a Structured
Streaming ``foreachBatch`` handler.
"""

__version__ = "0.1.0"
