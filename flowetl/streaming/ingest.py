"""The ingest jobs as one configurable Structured Streaming query.

Per micro-batch (``foreachBatch``) the job:

1. de-duplicates the batch on message coordinates (archive replays),
2. parses it leniently (exact width, bad numbers as 0) or strictly
   (rejecting malformed records),
3. tokenises the subscriber number when the anonymise flag says so, before
   anything is written or shown,
4. writes accepted records, if any, to Parquet folders per load date and
   batch, or to a catalog table partitioned by load date,
5. writes refused messages, with reasons, to a quarantine folder, or to the
   rejection table of the catalog table,
6. records the batch's start and end positions per partition in a ledger.

A batch may be delivered again after a crash (``foreachBatch`` is
at-least-once). Folders and ledgers of a batch replace those of its earlier
attempt; a catalog table takes only messages that it doesn't hold yet. Batch ids are prefixed by the streaming query id, which
persists in the checkpoint, so a new checkpoint never overwrites old output.
The batch is persisted once and released at the end, instead of being
recomputed by each of these actions; only an archive that goes to folders in
large batches is read again for the refusals. Its ledger comes from the
coordinates that were recorded to find copies.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass, field
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowetl.layout import FLOW, Layout
from flowetl.operators.parse import (
    lenient_records, quarantine, rejected_records, rejections, strict_records, width_refusals, with_fields)
from flowetl.operators.privacy import anonymize_table, parse_flag
from flowetl.sinks.files import write_batch_folders
from flowetl.sinks.flow_table import add_absent, add_unstored, append, claim_flow_table, create_flow_table, rejection_table
from flowetl.sinks.tables import SHORT_METHODS, session_settings, write_ledger
from flowetl.sources.messages import COORDINATES, distinct_payloads, drop_copies

SEEN_BLOCK_BITS = 20  # offsets of one block of recorded coordinates
SEEN = "topic string, offset long, copies long, run string, part int, block long, batch long"


@dataclass
class IngestJob:
    """Settings of one ingest query.

    ``sink`` is ``"folders"`` (``output`` is a path) or ``"table"`` (``output``
    is a catalog table name). ``parse`` is ``"lenient"`` or ``"strict"``.
    ``interval_seconds=None`` processes what is available and stops
    (backfills, tests); otherwise a processing-time trigger runs until stopped.
    ``rebalance`` redistributes a batch by load date before writing folders,
    for batches large enough to hold many dates (a dump taken in one batch);
    live micro-batches skip it to keep latency low. ``on_error="fail"`` makes
    the strict job stop at the first malformed record (the batch is not
    committed and is read again on restart) instead of rejecting it.
    ``rtt_sentinel`` (for example 4294967295) is read as 0 in the
    round-trip-time columns instead of wrapping to -1 when narrowed.
    ``width``, where given, must be the number of fields that the layout reads.
    """

    topic: str
    checkpoint: str
    output: str
    quarantine_path: str
    ledger_path: str
    group: str = "flow-etl"
    sink: str = "folders"
    parse: str = "lenient"
    anonymize: str = "n"
    key: str | None = None
    layout: Layout = FLOW
    interval_seconds: int | None = None
    deduplicate: bool = True
    date_from: str = "row"
    reports_path: str | None = None
    preview_rows: int = 20
    rebalance: bool = False
    on_error: str = "reject"
    rtt_sentinel: int | None = None
    width: int | None = None
    after_write: Callable[[int], None] | None = field(default=None, repr=False)

    def check(self, spark: SparkSession) -> None:
        """Refuse bad settings before anything is read."""
        if parse_flag(self.anonymize) and self.key is None:
            raise ValueError("anonymising needs a key")
        if self.sink not in ("folders", "table"):
            raise ValueError("sink must be 'folders' or 'table'")
        if self.parse not in ("lenient", "strict"):
            raise ValueError("parse must be 'lenient' or 'strict'")
        if self.width is not None and self.width != self.layout.width:
            raise ValueError(f"the width setting is {self.width}, but layout {self.layout.name} reads {self.layout.width} fields")
        if self.on_error not in ("reject", "fail"):
            raise ValueError("on_error must be 'reject' or 'fail'")
        if self.sink == "table":
            claim_flow_table(spark, self.output, self.checkpoint)
            create_flow_table(spark, self.output, self.layout, parse_flag(self.anonymize), self.checkpoint)

    def _handle(self, spark: SparkSession, run_id: Callable[[], str]):
        first = True  # the first batch after a start may be one that was written before a crash

        def handle(batch: DataFrame, batch_id: int) -> None:
            with session_settings(batch.sparkSession, SHORT_METHODS):
                take(batch, batch_id)

        def take(batch: DataFrame, batch_id: int) -> None:
            nonlocal first
            run = run_id()
            label = f"{run}-{batch_id:010d}"
            msgs, coordinates, repeated = batch, None, None
            if self.deduplicate and self.sink == "table":
                msgs = distinct_payloads(batch)
            elif self.deduplicate:
                msgs, coordinates, repeated = new_messages(spark, batch, f"{self.ledger_path}_seen", run, batch_id)
            split = with_fields(msgs, keep=["timestamp"])
            # The split fields of a large batch outgrow memory, and splitting a second time costs less than their way to disk and back.
            if not (self.rebalance and self.sink == "folders" and self.reports_path is None):
                split.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                if self.parse == "lenient":
                    records = lenient_records(split, self.layout, sentinel=self.rtt_sentinel)
                    refused = width_refusals(split, self.layout.width, keep=["timestamp"])
                else:
                    records = strict_records(split, self.layout, on_error=self.on_error,
                                             sentinel=self.rtt_sentinel)
                    refused = rejections(split, self.layout, keep=["timestamp"])
                if coordinates is not None and not split.is_cached:
                    # Refusals are narrow and few, so copies are looked for among them alone, and the batch is read once for them.
                    found = (quarantine(batch, self.layout.width, keep=["timestamp"]) if self.parse == "lenient"
                             else rejected_records(batch, self.layout, keep=["timestamp"]))
                    refused = without(distinct_payloads(found), repeated)
                records = anonymize_table(records, self.anonymize, self.key, self.layout.key_column)
                write = add_absent if first or self.deduplicate else append
                # Where a malformed record stops the job, all are looked at before anything is written.
                if records.count() if self.on_error == "fail" else not records.isEmpty():
                    if self.sink == "folders":
                        write_batch_folders(records, self.output, label, self.layout.date_column, self.date_from,
                                            rebalance=self.rebalance)
                    elif self.rebalance and write is add_absent:
                        add_unstored(records, self.output)  # the split is kept, so typing a few columns again costs little
                    else:
                        write(records, self.output, self.rebalance)
                    if self.reports_path is not None:
                        self._reports(records, run, label)
                if self.sink == "folders":
                    write_ledger(refused.withColumn("run", F.lit(run)).withColumn("batch", F.lit(batch_id)), self.quarantine_path)
                else:
                    write(refused, rejection_table(self.output))
                held = coordinates if coordinates is not None else split if split.is_cached else msgs
                ledger = held.groupBy("topic", "partition").agg(
                    F.min("offset").alias("from_offset"),
                    (F.max("offset") + F.lit(1)).alias("until_offset"),
                    F.count(F.lit(1)).alias("messages"),
                ).select(
                    F.lit(self.group).alias("group"), "topic", "partition",
                    F.lit(self.checkpoint).alias("checkpoint_id"), F.lit(batch_id).cast("bigint").alias("batch_id"),
                    "from_offset", "until_offset", "messages", F.current_timestamp().alias("recorded_at"),
                    F.lit(run).alias("run"), F.lit(batch_id).alias("batch"),
                )
                write_ledger(ledger, self.ledger_path)
                if self.after_write is not None:
                    self.after_write(batch_id)
                first = False
            finally:
                split.unpersist()

        return handle

    def _reports(self, records: DataFrame, run: str, label: str) -> None:
        """Per-batch counts per load date and a tokenised preview, written beside the ledger."""
        date = self.layout.date_column
        counts = records.groupBy(F.col(date).alias("load_date")).agg(F.count(F.lit(1)).alias("count"))
        write_ledger(counts.withColumn("run", F.lit(run)).withColumn("batch", F.lit(label)),
                     f"{self.reports_path}/counts")
        preview = records.orderBy("partition", "offset").limit(self.preview_rows)
        if not parse_flag(self.anonymize):
            if self.key is not None:
                preview = anonymize_table(preview, "y", self.key, self.layout.key_column)
            else:
                preview = preview.drop(self.layout.key_column)
        write_ledger(preview.withColumn("run", F.lit(run)).withColumn("batch", F.lit(label)),
                     f"{self.reports_path}/preview")

    def start(self, spark: SparkSession, messages: DataFrame):
        """Start the streaming query over ``messages`` (a streaming DataFrame)."""
        self.check(spark)
        holder: dict[str, str] = {}
        ready = threading.Event()

        def run_id() -> str:
            ready.wait()
            return holder["id"]

        writer = (
            messages.writeStream.foreachBatch(self._handle(spark, run_id))
            .option("checkpointLocation", self.checkpoint)
        )
        if self.interval_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{int(self.interval_seconds)} seconds")
        query = writer.start()
        holder["id"] = str(query.id).replace("-", "")
        ready.set()
        return query


def new_messages(spark: SparkSession, batch: DataFrame, path: str, run: str,
                 batch_id: int) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Each message of the batch once, without those that an earlier batch of this run held.

    Beside the messages it returns their coordinates, which are cheap to read,
    and those that an earlier batch held (None if there are none).
    Coordinates are recorded under ``path``, in a folder for each batch, partition and
    block of offsets, and only the blocks that this batch touches are read
    again. What this batch recorded in an attempt before is replaced, so a
    replay gives the same messages.
    """
    # Dealt by folder, so that each gets one file however many blocks the batch holds.
    placed = batch.select("topic", "offset", F.col("partition").alias("part"), F.shiftright("offset", SEEN_BLOCK_BITS).alias("block"))
    own = placed.repartition("part", "block").groupBy("topic", "part", "block", "offset").agg(F.count(F.lit(1)).alias("copies"))
    (own.withColumn("run", F.lit(run)).withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run", "part", "block", "batch").parquet(path))
    own = spark.read.schema(SEEN).parquet(path).where((F.col("run") == run) & (F.col("batch") == batch_id)).withColumn("partition", F.col("part"))
    msgs = drop_copies(batch, own.where("copies > 1"))
    seen = recorded_blocks(spark, path, run, own, batch_id)
    if seen is not None:
        repeated = seen.select("topic", F.col("part").alias("partition"), "offset").join(own, COORDINATES, "left_semi")
        if not repeated.isEmpty():
            return without(msgs, repeated), without(own, repeated), repeated
    return msgs, own, None


def without(rows: DataFrame, repeated: DataFrame | None) -> DataFrame:
    """``rows`` but for those at the coordinates in ``repeated``."""
    return rows if repeated is None else rows.join(repeated, COORDINATES, "left_anti").select(rows.columns)


def recorded_blocks(spark: SparkSession, path: str, run: str, coordinates: DataFrame, batch_id: int) -> DataFrame | None:
    """Coordinates that batches before ``batch_id`` recorded in the blocks of ``coordinates``; None before the first batch.

    A bus hands over consecutive offsets, so a batch touches few blocks of
    each partition; their range in each partition selects the folders.
    """
    if batch_id == 0:
        return None
    ranges = coordinates.groupBy("part").agg(F.min("block").alias("low"), F.max("block").alias("high")).collect()
    touched = F.lit(False)
    for r in ranges:
        touched = touched | ((F.col("part") == r.part) & F.col("block").between(r.low, r.high))
    seen = spark.read.schema("topic string, offset long, run string, part int, block long, batch long").parquet(path)
    return seen.where((F.col("run") == run) & (F.col("batch") < batch_id) & touched)


def run_to_completion(query, timed: bool = False) -> None:
    """Wait for an ``availableNow`` query to finish, or drain a timed one and stop it."""
    if timed:
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    else:
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
