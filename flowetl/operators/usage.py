"""Analyses of the typed feed: connection quality per site, usage sessions per subscriber."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowetl.functions.crypto import encrypt_column
from flowetl.functions.numbers import SENTINEL, float_or_null, long_or_null
from flowetl.layout import FLOW, Layout
from flowetl.operators.parse import COORDS, parse_strict, typed_columns, width_filter, with_fields
from flowetl.sources.messages import distinct_messages

SITE = ["load_date", "site_name", "radio_access_type"]
SCORES = ["qoe_in_external", "qoe_in_internal", "qoe_out_external", "qoe_out_internal"]
SESSION_GAP = 1800  # seconds


def network_quality_by_site(messages: DataFrame, layout: Layout = FLOW) -> DataFrame:
    """Round-trip times and quality scores per load date, site and radio technology.

    The median and the 95th percentile are measured values: the smallest that
    so many of the group's times do not exceed. Unreadable or missing
    measurements (the round-trip-time sentinel among them) count nowhere; a
    group without any has null.

    Flows are first added up per distinct time, so a busy site reaches its
    window as a list of times, not of flows.
    """
    field = {c.name: F.get("fields", F.lit(c.field)) for c in layout.columns}
    time = long_or_null(field["external_rtt"])
    scores = [float_or_null(field[name]) for name in SCORES]
    finite = [F.when(~F.isnan(s) & (F.abs(s) < float("inf")), s.cast("double")).alias(n)
              for s, n in zip(scores, SCORES, strict=True)]
    flows = distinct_messages(width_filter(with_fields(messages), layout.width).select(
        *COORDS, *typed_columns(layout, only=SITE), F.when(time.between(0, SENTINEL - 1), time).alias("rtt"), *finite))

    per_time = flows.groupBy(*SITE, "rtt").agg(
        F.count("*").alias("flows"), F.count("rtt").alias("timed"),
        *(f(name).alias(f"{name}_{f.__name__}") for name in SCORES for f in (F.sum, F.count)))
    group = Window.partitionBy(*SITE)
    ranked = per_time.withColumn("all_timed", F.sum("timed").over(group)).withColumn(
        "up_to", F.sum("timed").over(group.orderBy("rtt").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return ranked.groupBy(*SITE).agg(
        F.sum("flows").alias("flows"), F.sum("timed").alias("rtt_flows"),
        *(F.min(F.when(F.col("up_to") * 100 >= F.col("all_timed") * percent, F.col("rtt"))).alias(name)
          for name, percent in (("rtt_median", 50), ("rtt_p95", 95))),
        *(F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name) for name in SCORES))


def subscriber_sessions(messages: DataFrame, key: str, layout: Layout = FLOW, gap: int = SESSION_GAP) -> DataFrame:
    """Usage sessions of each subscriber, named by token: start, end, flows and octets.

    A flow joins a session when it starts at most ``gap`` seconds after the
    latest end in it. A flow that ends before it starts ends at its start.

    Flows that start in the same ``gap``-long stretch of time always share a
    session, so they are added up first. Even a subscriber with a third of
    all flows then has one row per stretch to put in order.
    """
    flows = distinct_messages(parse_strict(messages, layout, only=["msisdn", "flow_start", "flow_end", "total_octets"]))
    start = F.unix_seconds("flow_start")
    stretches = flows.groupBy("msisdn", F.floor(start / F.lit(gap)).alias("stretch")).agg(
        F.min(start).alias("start"), F.max(F.greatest(start, F.unix_seconds("flow_end"))).alias("end"),
        F.count("*").alias("flows"), F.sum(F.col("total_octets").cast("decimal(20,0)")).alias("octets"))
    in_order = Window.partitionBy("msisdn").orderBy("stretch")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = stretches.withColumn("opens", F.coalesce(F.col("start") > reached + gap, F.lit(True)).cast("int"))
    sessions = opened.withColumn("session", F.sum("opens").over(in_order)).groupBy("msisdn", "session").agg(
        F.timestamp_seconds(F.min("start")).alias("session_start"), F.timestamp_seconds(F.max("end")).alias("session_end"),
        F.sum("flows").alias("flows"), F.sum("octets").cast("decimal(38,0)").alias("total_octets"))
    return sessions.select(encrypt_column(F.col("msisdn"), key).alias("token"),
                           "session_start", "session_end", "flows", "total_octets")
