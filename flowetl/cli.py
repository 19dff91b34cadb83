"""Command-line entry point for the ingest jobs.

Settings come from ``spark.flowapp.*`` keys given to spark-submit (``--conf``)
or from one run of a ``job_settings`` table, and are validated before any
message is read::

    spark-submit --conf spark.flowapp.sourceTopic=mobile-flows \\
                 --conf spark.flowapp.groupId=flow-etl \\
                 --conf spark.flowapp.duration=5 \\
                 --conf spark.flowapp.isAnonymize=y \\
                 --conf spark.flowapp.parquetFilePath=s3://bucket/flows \\
                 --conf spark.flowapp.broker_list=broker1:9092 \\
                 --conf spark.flowetl.anonymize.secret=... \\
                 -m flowetl.cli files --checkpoint s3://bucket/ckpt/flows

``files`` is the lenient job writing folders per load date and batch,
``table`` the strict job appending to a catalog table, and ``routed`` the
strict job writing clear or anonymised records to the table the flag picks.
A new checkpoint starts at the latest offsets, at a group's stored positions
(``--positions``), after an earlier run's ledger (``--ledger``) or at a time
(``--start-at``); an existing checkpoint
always resumes where it stopped.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from flowetl.functions.crypto import resolve_key
from flowetl.layout import FLOW, Layout, load_layout
from flowetl.operators.positions import ledger_positions, stored_offsets
from flowetl.operators.settings import REQUIRED_SETTINGS, SETTING_PREFIX, validate_settings
from flowetl.sources.messages import starting_offsets, stream_messages
from flowetl.streaming.ingest import IngestJob

SETTING_NAMES = REQUIRED_SETTINGS + ["columnNumber", "destTopic", "zookeepers"]


@dataclass
class RunSettings:
    topic: str
    group_id: str
    interval_seconds: int
    anonymize: bool
    width: int
    path: str
    brokers: str


def settings_frame_from_conf(spark: SparkSession, run_name: str = "submitted"):
    """The ``spark.flowapp.*`` keys of this application as a one-run settings table."""
    conf = dict(spark.sparkContext.getConf().getAll())
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(run_name, SETTING_PREFIX + n, conf[SETTING_PREFIX + n], now) for n in SETTING_NAMES
            if SETTING_PREFIX + n in conf]
    return spark.createDataFrame(rows, "run_name string, setting string, value string, set_at timestamp")


def resolve_settings(spark: SparkSession, settings, run_name: str, width: int = FLOW.width) -> RunSettings:
    """Validate one run's settings; stop with every problem listed if any."""
    rows = validate_settings(settings.where(F.col("run_name") == run_name), width).collect()
    if not rows:
        raise SystemExit(f"no settings for run {run_name!r}")
    row = rows[0]
    if row.problems:
        raise SystemExit(f"settings of run {run_name!r} are unusable: {', '.join(row.problems)}")
    brokers = (
        settings.where((F.col("run_name") == run_name) & (F.col("setting") == SETTING_PREFIX + "broker_list"))
        .agg(F.max_by("value", "set_at")).first()[0]
    )
    return RunSettings(row.topic, row.group_id, row.interval_seconds, row.anonymize, row.width, row.path, brokers)


def build_job(mode: str, run: RunSettings, checkpoint: str, key: str | None, table: str | None,
              on_error: str = "reject", rtt_sentinel: int | None = None, layout: Layout = FLOW) -> IngestJob:
    flag = "y" if run.anonymize else "n"
    common = dict(
        topic=run.topic, checkpoint=checkpoint, group=run.group_id, anonymize=flag, key=key,
        quarantine_path=f"{run.path}_quarantine", ledger_path=f"{run.path}_ledger",
        interval_seconds=run.interval_seconds, deduplicate=False, reports_path=f"{run.path}_reports",
        on_error=on_error, rtt_sentinel=rtt_sentinel, layout=layout, width=run.width,
    )
    if mode == "files":
        return IngestJob(output=run.path, sink="folders", parse="lenient", **common)
    if mode == "table":
        return IngestJob(output=table or "flow_records", sink="table", parse="strict", **common)
    if mode == "routed":
        chosen = "flow_records_anon" if run.anonymize else "flow_records_clear"
        return IngestJob(output=table or chosen, sink="table", parse="strict", **common)
    raise SystemExit(f"unknown mode {mode!r}")


def start_millis(text: str) -> int:
    """Epoch milliseconds of a UTC time written ``yyyy-MM-ddTHH:mm:ss``."""
    moment = dt.datetime.fromisoformat(text)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return int(moment.timestamp() * 1000)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="flowetl", description=__doc__.splitlines()[0])
    parser.add_argument("mode", choices=["files", "table", "routed"])
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder of this job (shared storage)")
    parser.add_argument("--settings", help="path of a job_settings table; default: spark.flowapp.* keys")
    parser.add_argument("--run", default="submitted", help="run name in the settings table")
    parser.add_argument("--table", help="catalog table for the table modes")
    parser.add_argument("--positions", help="path of an offset_saves table to resume from")
    parser.add_argument("--ledger", help="ledger folder of an earlier run to go on after, when its checkpoint is lost")
    parser.add_argument("--partitions", type=int, default=0,
                        help="number of partitions the topic has now; those without a position start at their first message")
    parser.add_argument("--layouts", help="path of a record_layouts table; default: the built-in flow layout")
    parser.add_argument("--layout", default="flow", help="name of the layout in that table")
    parser.add_argument("--start-at", help="start a new checkpoint at this UTC time (yyyy-MM-ddTHH:mm:ss)")
    parser.add_argument("--fail-on-error", action="store_true",
                        help="strict modes: stop at the first malformed record instead of rejecting it")
    parser.add_argument("--rtt-sentinel", type=int, help="read this round-trip time (e.g. 4294967295) as 0")
    parser.add_argument("--max-offsets-per-trigger", type=int,
                        help="upper bound of messages per micro-batch, so a persisted batch fits in memory")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"flowetl-{args.mode}").getOrCreate()
    settings = (spark.read.parquet(args.settings) if args.settings
                else settings_frame_from_conf(spark, args.run))
    layout = load_layout(spark.read.parquet(args.layouts), args.layout) if args.layouts else FLOW
    run = resolve_settings(spark, settings, args.run, layout.width)
    key = resolve_key(spark, None) if run.anonymize else None
    job = build_job(args.mode, run, args.checkpoint, key, args.table,
                    "fail" if args.fail_on_error else "reject", args.rtt_sentinel, layout)
    start, start_ms = None, None
    if sum(map(bool, (args.positions, args.ledger, args.start_at))) > 1:
        raise SystemExit("give only one of --positions, --ledger and --start-at")
    if args.positions:
        stored = stored_offsets(spark.read.parquet(args.positions))
        mine = stored.where((F.col("group_id") == run.group_id) & (F.col("topic") == run.topic))
        start = starting_offsets(run.topic, mine.select("partition", "from_offset"), args.partitions)
    elif args.ledger:
        taken = ledger_positions(spark.read.parquet(args.ledger)).where(F.col("topic") == run.topic)
        start = starting_offsets(run.topic, taken.select("partition", "from_offset"), args.partitions)
    elif args.start_at:
        start_ms = start_millis(args.start_at)
    else:
        start = "latest"
    stream = stream_messages(spark, run.topic, brokers=run.brokers, starting_offsets=start,
                             starting_timestamp=start_ms, max_offsets_per_trigger=args.max_offsets_per_trigger)
    query = job.start(spark, stream)
    query.awaitTermination()


if __name__ == "__main__":
    main(sys.argv[1:])
