"""Ready-made jobs over a folder of tables (one ``<name>.parquet`` per table).

Each function takes a SparkSession and the folder, reads what it needs
(``flow_messages``, ``offset_saves``, ``record_layouts``, ``job_settings``)
and returns a DataFrame. Jobs that write (sinks, streams) put their output
in a fresh folder under ``spark.checkpoint.dir`` and return it read back.
"""
