"""Streamed and batch jobs agree with each other and with the parsers, on odd tables."""

from pyspark.sql import functions as F

from flowetl.plans import common, feed, jobs
from tests.compare import diff, spark_rows


def blank_dates_as_null(df):
    return df.withColumn("load_date", F.when(F.col("load_date") != "", F.col("load_date")))


def test_stream_equals_backfill(spark, odd):
    streamed = spark_rows(jobs.ingest_lenient_to_files(spark, odd))
    backfilled = spark_rows(blank_dates_as_null(jobs.backfill_dump_to_table(spark, odd)))
    only_stream, only_backfill = diff(streamed, backfilled)
    assert not only_stream and not only_backfill


def test_stream_table_equals_strict_parse(spark, odd):
    lay = common.layout(spark, odd)
    table = spark_rows(jobs.ingest_routed_to_tables(spark, odd, "n"))
    strict = feed.parse_strict(spark, odd).where(F.col("topic") == common.MAIN_TOPIC).select(*lay.names)
    only_table, only_parse = diff(table, spark_rows(strict))
    assert not only_table and not only_parse


def test_archive_sinks_hold_each_accepted_message_once(spark, odd):
    lay = common.layout(spark, odd)
    lenient = feed.parse_lenient(spark, odd).where(F.col("topic") == common.MAIN_TOPIC).select(*lay.names)
    folders = spark_rows(jobs.batch_directory_sink(spark, odd))
    only_folders, only_parse = diff(folders, spark_rows(blank_dates_as_null(lenient)))
    assert not only_folders and not only_parse
