"""Operational reports over the feed: batches, losses, duplicates, skew, volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowetl.operators import batches as B
from flowetl.operators import parse as P
from flowetl.operators import profiles as R
from flowetl.operators import usage as U
from flowetl.plans import common


def batch_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hourly batch: messages and records the lenient parse accepts."""
    return B.batch_row_count(common.messages(spark, tables_dir), common.layout(spark, tables_dir))


def count_by_load_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hourly batch and load date: records the strict parse accepts."""
    return B.count_by_load_date(common.messages(spark, tables_dir), common.layout(spark, tables_dir))


def batch_first_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hourly batch: the load date of its first accepted record."""
    return B.batch_first_date(common.messages(spark, tables_dir), common.layout(spark, tables_dir))


def batch_preview(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """The first twenty anonymised records of each hourly batch."""
    return B.batch_preview(common.messages(spark, tables_dir), common.key(spark, key),
                           common.layout(spark, tables_dir))


def field_count_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per topic and field count."""
    return R.field_count_profile(common.messages(spark, tables_dir, None))


def accepted_rejected_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: raw rows, messages, lenient and strict acceptance, rejections."""
    return R.reconciliation(common.messages(spark, tables_dir, None), common.layout(spark, tables_dir))


def duplicate_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates the archive holds more than once."""
    return R.duplicate_message_report(common.messages(spark, tables_dir, None))


def producer_retry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same key and payload sent again at a later offset."""
    return R.producer_retry_report(common.messages(spark, tables_dir, None))


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of absent offsets inside each partition."""
    return R.offset_gap_report(common.messages(spark, tables_dir, None))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted flows whose load date differs from their arrival date."""
    return R.late_arrival_report(common.messages(spark, tables_dir), common.layout(spark, tables_dir))


def partition_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per partition and share of the topic."""
    return R.partition_skew_report(common.messages(spark, tables_dir, None))


def hot_key_report(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ten busiest message keys per topic."""
    return R.hot_key_report(common.messages(spark, tables_dir, None), top)


def rejection_reasons_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused messages per arrival day and reason."""
    lay = common.layout(spark, tables_dir)
    rejected = P.rejected_records(common.messages(spark, tables_dir), lay, keep=["timestamp"])
    return R.rejection_reasons_by_day(rejected)


def daily_volume_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic and subscribers per load date, site and business unit."""
    return R.daily_volume_by_site(common.messages(spark, tables_dir), common.layout(spark, tables_dir))


def sentinel_rtt_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted flows per probe carrying the round-trip-time sentinel."""
    return R.sentinel_rtt_report(common.messages(spark, tables_dir), common.layout(spark, tables_dir))


def distinct_subscribers_per_date(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Distinct subscribers per load date, by number and by token."""
    return R.subscriber_counts(common.messages(spark, tables_dir), common.key(spark, key),
                               common.layout(spark, tables_dir))


def approx_distinct_subscribers_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct subscribers per load date (HyperLogLog++, 1% standard error)."""
    return R.approx_subscribers(common.messages(spark, tables_dir), common.layout(spark, tables_dir))


def shared_token_report(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Subscriber numbers reached from several distinct raw texts."""
    return R.shared_token_report(common.messages(spark, tables_dir), common.key(spark, key),
                                 common.layout(spark, tables_dir))


def rejections_by_probe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per probe and arrival day: messages, strict acceptances and refusals by reason."""
    return R.rejections_by_probe(common.messages(spark, tables_dir), common.layout(spark, tables_dir))


def network_quality_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-trip times and quality scores per load date, site and radio technology."""
    return U.network_quality_by_site(common.messages(spark, tables_dir), common.layout(spark, tables_dir))


def subscriber_sessions(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Usage sessions of each subscriber, under the subscriber's token."""
    return U.subscriber_sessions(common.messages(spark, tables_dir), common.key(spark, key),
                                 common.layout(spark, tables_dir))
