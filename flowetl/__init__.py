"""flowetl: typed ingest of delimited network-flow messages on Spark.

The package turns a message bus topic (or an archived dump of it) carrying
comma-separated mobile-network flow records into typed, date-partitioned
Parquet, and answers the operational questions that come with such a feed:
how much input is rejected and why, where each consumer stands in the log,
which keys and partitions are hot, and whether anonymisation holds.

Every operator is a plain function over DataFrames and Columns built from
``pyspark.sql.functions``, so the same code serves batch and Structured
Streaming jobs and stays inside whole-stage code generation.
"""

__all__ = ["functions", "operators", "sources", "sinks", "streaming", "plans"]
