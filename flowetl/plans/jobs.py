"""Jobs that write: batch folders, catalog tables, streams and backfills.

Each job writes into a fresh folder (or catalog database) under
``spark.checkpoint.dir`` and returns what it wrote, read back. Over an
archive, a batch is an hourly interval of the message timestamp; all
batches are written by one distributed job, each into its own partition.
"""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowetl.functions.crypto import KEY_CONF, hidden_key
from flowetl.functions.timing import batch_start
from flowetl.operators import parse as P
from flowetl.operators import positions as O
from flowetl.operators.privacy import anonymize_table, parse_flag
from flowetl.plans import common
from flowetl.sinks.files import read_batch_folders, write_batch_folders
from flowetl.sinks.flow_table import add_absent, create_flow_table, read_flow_table
from flowetl.sinks.tables import replace_dates, write_ledger
from flowetl.sources.messages import distinct_messages, distinct_payloads, read_table, starting_offsets, stream_messages
from flowetl.streaming.ingest import IngestJob, run_to_completion
from flowetl.workspace import new_database, new_run_dir

BATCH_SECONDS = 3600
FILES_PER_BATCH = 64  # of an archive, in one micro-batch


def dump_glob(tables_dir: str) -> str:
    """Glob that matches the topic's dump alone in a tables folder, for the file stream source."""
    return f"{tables_dir.rstrip('/')}/flow_messages[.]parquet"


def run_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[1]


def hour_batch(run: str) -> Column:
    """Batch id of an archived message: the run, then the number of its hourly interval."""
    hour = F.floor(F.unix_seconds(F.col("batch_start")) / F.lit(BATCH_SECONDS)).cast("bigint")
    return F.concat(F.lit(run), F.lit("-"), F.lpad(hour.cast("string"), 10, "0"))


def archived_batches(spark: SparkSession, tables_dir: str, run: str) -> DataFrame:
    """Distinct raw messages of the main topic with their hourly ``batch_start`` and ``batch`` id."""
    msgs = common.messages(spark, tables_dir)
    raw = distinct_messages(msgs.select(*P.COORDS, "value", "timestamp"))
    raw = raw.withColumn("batch_start", batch_start(F.col("timestamp"), BATCH_SECONDS))
    return raw.withColumn("batch", hour_batch(run))


def batch_directory_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient records of each hourly batch, written under folders per load date and batch."""
    lay = common.layout(spark, tables_dir)
    path = new_run_dir(spark, "batch_directory_sink")
    records = P.parse_lenient(archived_batches(spark, tables_dir, run_name(path)), lay, keep=["batch"])
    write_batch_folders(records, path, F.col("batch"), lay.date_column, rebalance=True)
    return read_batch_folders(spark, path, lay)


def skip_empty_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hourly batch: files only when records were accepted; the ledger advances always.

    Only the record write needs whole payloads de-duplicated; the ledger and
    the per-batch counts are computed from narrow scan-side projections.
    """
    lay = common.layout(spark, tables_dir)
    path = new_run_dir(spark, "skip_empty_batches")
    run = run_name(path)
    records = P.parse_lenient(archived_batches(spark, tables_dir, run), lay, keep=["batch"])
    write_batch_folders(records, f"{path}/data", F.col("batch"), lay.date_column, rebalance=True)
    msgs = common.messages(spark, tables_dir).withColumn(
        "batch_start", batch_start(F.col("timestamp"), BATCH_SECONDS)).withColumn("batch", hour_batch(run))
    ledger = msgs.groupBy("topic", "partition", "batch").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + F.lit(1)).alias("until_offset"),
        F.count_distinct("offset").alias("messages"),
    ).withColumn("run", F.lit(run))
    write_ledger(ledger, f"{path}/ledger")
    count = field_count_of(msgs)
    flags = distinct_messages(msgs.select(
        *P.COORDS, "batch", "batch_start", F.coalesce(count == F.lit(lay.width), F.lit(False)).alias("ok")))
    per_batch = flags.groupBy("batch", "batch_start").agg(
        F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("ok"), F.lit(1))).alias("accepted")
    )
    files = spark.read.schema("batch string").parquet(f"{path}/data").select("batch").distinct()
    wrote = files.withColumn("wrote_files", F.lit(True))
    recorded = spark.read.parquet(f"{path}/ledger").where(F.col("run") == run).select(
        F.col("batch").cast("string")).distinct().withColumn("ledger_recorded", F.lit(True))
    return per_batch.join(wrote, "batch", "left").join(recorded, "batch", "left").select(
        "batch_start", "messages", "accepted",
        F.coalesce(F.col("wrote_files"), F.lit(False)).alias("wrote_files"),
        F.coalesce(F.col("ledger_recorded"), F.lit(False)).alias("ledger_recorded"),
    )


def field_count_of(msgs: DataFrame) -> Column:
    """Field count of each message's payload (null for a null payload)."""
    from flowetl.functions.text import payload_text, scrub_newlines, split_fields

    fields = split_fields(scrub_newlines(payload_text(F.col("value"))))
    return F.when(fields.isNotNull(), F.size(fields))


def table_append_sink(spark: SparkSession, tables_dir: str, days: int = 5) -> DataFrame:
    """Strict records appended to catalog table ``flow_records``, one batch for every ``days`` days of arrival.

    The last batch is delivered twice, as after a failed commit; the table
    takes each message once.
    """
    lay = common.layout(spark, tables_dir)
    table = f"{new_database(spark, 'table_append_sink')}.flow_records"
    create_flow_table(spark, table, lay)
    msgs = common.messages(spark, tables_dir).withColumn("day", F.unix_date(F.to_utc_timestamp("timestamp", F.current_timezone()).cast("date")))
    span = msgs.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    starts = [] if span["first"] is None else list(range(span["first"], span["last"] + 1, days))
    for start in [*starts, *starts[-1:]]:
        batch = msgs.where(F.col("day").between(start, start + days - 1)).select(*P.COORDS, "value")
        add_absent(P.parse_strict(distinct_payloads(batch), lay), table, rebalance=True)
    return read_flow_table(spark, table).select(*lay.names)


def route_by_mode(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """The feed written clear and anonymised to two tables; rows per table and load date.

    The feed is parsed once: the anonymised table is derived from the clear
    table just written, a columnar read instead of a second parse.
    """
    k = common.key(spark, key)
    lay = common.layout(spark, tables_dir)
    db = new_database(spark, "route_by_mode")
    tables = {"n": f"{db}.flow_records_clear", "y": f"{db}.flow_records_anon"}
    msgs = distinct_payloads(common.messages(spark, tables_dir).select(*P.COORDS, "value"))
    replace_dates(spark, P.parse_strict(msgs, lay), tables["n"], lay.date_column)
    clear = read_flow_table(spark, tables["n"]).select(*lay.names)
    replace_dates(spark, anonymize_table(clear, "y", k, lay.key_column), tables["y"], lay.date_column)
    counts = [
        read_flow_table(spark, table).groupBy(lay.date_column).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(mode).alias("mode"), F.col(lay.date_column).alias("load_date"), "rows")
        for mode, table in (("clear", tables["n"]), ("anonymized", tables["y"]))
    ]
    return counts[0].unionByName(counts[1])


def backfill_dump_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A whole archived dump loaded in one batch, replacing the load dates it covers.

    Refused messages go to a quarantine table with their reasons; they are
    picked out on the scan side, so only their narrow rows are shuffled.
    """
    lay = common.layout(spark, tables_dir)
    db = new_database(spark, "backfill")
    raw = common.messages(spark, tables_dir).select(*P.COORDS, "value", "timestamp")
    replace_dates(spark, P.parse_lenient(distinct_payloads(raw), lay), f"{db}.flow_records", lay.date_column)
    refused = distinct_messages(P.quarantine(raw, lay.width, keep=["timestamp"]))
    refused.write.mode("overwrite").format("parquet").saveAsTable(f"{db}.flow_quarantine")
    return read_flow_table(spark, f"{db}.flow_records").select(*lay.names)


def _ingest(spark: SparkSession, tables_dir: str, purpose: str, *, sink: str, parse: str, flag: str,
            key: str | None = None, messages: DataFrame | None = None, group: str = "flow-etl",
            table: str = "flow_records") -> tuple[IngestJob, str]:
    lay = common.layout(spark, tables_dir)
    run = new_run_dir(spark, purpose)
    output = f"{run}/data"
    if sink == "table":
        output = f"{new_database(spark, purpose)}.{table}"
    job = IngestJob(
        topic=common.MAIN_TOPIC, checkpoint=f"{run}/checkpoint", output=output,
        quarantine_path=f"{run}/quarantine", ledger_path=f"{run}/ledger", group=group,
        sink=sink, parse=parse, anonymize=flag, key=common.preview_key(spark, key),
        layout=lay, reports_path=f"{run}/reports", rebalance=True,
    )
    stream = messages if messages is not None else stream_messages(spark, common.MAIN_TOPIC, path=dump_glob(tables_dir),
                                                                                      max_files_per_trigger=FILES_PER_BATCH)
    run_to_completion(job.start(spark, stream))
    return job, run


def ingest_lenient_to_path(spark: SparkSession, tables_dir: str, key: str | None = None) -> str:
    """Run the lenient clear ingest stream to completion; return the folder it wrote."""
    job, _ = _ingest(spark, tables_dir, "ingest_lenient_to_files", sink="folders", parse="lenient", flag="n", key=key)
    return job.output


def ingest_lenient_to_files(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """The lenient ingest stream: 45-field records, clear, into folders per load date and batch."""
    path = ingest_lenient_to_path(spark, tables_dir, key)
    return read_batch_folders(spark, path, common.layout(spark, tables_dir))


def ingest_lenient_anonymized_to_files(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """The lenient ingest stream in anonymised mode: subscriber number tokenised and last."""
    job, _ = _ingest(spark, tables_dir, "ingest_lenient_anonymized", sink="folders", parse="lenient", flag="y",
                     key=common.key(spark, key))
    return read_batch_folders(spark, job.output, job.layout, anonymized=True)


def resume_stream(spark: SparkSession, tables_dir: str, group: str, topic: str = common.MAIN_TOPIC,
                  brokers: str | None = None, partitions: int = 0) -> DataFrame:
    """The topic stream starting at the group's stored positions (inclusive).

    On a bus (``brokers``) the positions become the Kafka source's
    ``startingOffsets``, for as many ``partitions`` as the topic has now. Over a dump, the positions (one row per partition)
    are joined to the stream as a broadcast static table.
    """
    stored = O.stored_offsets(read_table(spark, tables_dir, "offset_saves"))
    positions = stored.where((F.col("group_id") == group) & (F.col("topic") == topic)).select(
        "partition", F.col("from_offset")
    )
    if brokers is not None:
        return stream_messages(spark, topic, brokers=brokers, starting_offsets=starting_offsets(topic, positions, partitions))
    stream = stream_messages(spark, topic, path=dump_glob(tables_dir), max_files_per_trigger=FILES_PER_BATCH)
    if positions.isEmpty():
        return stream.where(F.lit(False))  # a new group starts at the end of the log
    return O.resume_from_offsets(stream, positions)


def ingest_resumable_to_table(spark: SparkSession, tables_dir: str, group: str = "flow-etl", key: str | None = None) -> DataFrame:
    """The strict ingest stream from stored positions into table ``flow_records``."""
    stream = resume_stream(spark, tables_dir, group)
    job, _ = _ingest(spark, tables_dir, "ingest_resumable", sink="table", parse="strict", flag="n",
                     messages=stream, group=group, key=key)
    return read_flow_table(spark, job.output).select(*job.layout.names)


def ingest_routed_to_tables(spark: SparkSession, tables_dir: str, flag: str = "y", key: str | None = None) -> DataFrame:
    """The strict ingest stream into the table the mode picks (anonymised here)."""
    anonymized = parse_flag(flag)
    table = "flow_records_anon" if anonymized else "flow_records_clear"
    job, _ = _ingest(spark, tables_dir, "ingest_routed", sink="table", parse="strict", flag=flag,
                     key=common.key(spark, key) if anonymized else None, table=table)
    names = [n for n in job.layout.names if n != job.layout.key_column] + [job.layout.key_column]
    return read_flow_table(spark, job.output).select(*(names if anonymized else job.layout.names))


def topic_source(spark: SparkSession, tables_dir: str, topic: str = common.MAIN_TOPIC) -> DataFrame:
    """The topic read as a stream into Parquet (exactly once), read back one row per message."""
    run = new_run_dir(spark, "topic_source")
    query = (
        stream_messages(spark, topic, path=dump_glob(tables_dir)).writeStream.format("parquet")
        .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start(f"{run}/data")
    )
    run_to_completion(query)
    return distinct_messages(spark.read.parquet(f"{run}/data"))


def micro_batches(spark: SparkSession, tables_dir: str, interval_seconds: int = 5) -> DataFrame:
    """The topic cut into processing-time batches; per message, how many batches handed it over."""
    run = new_run_dir(spark, "micro_batches")

    def action(batch: DataFrame, batch_id: int) -> None:
        (batch.select(*P.COORDS).distinct().withColumn("batch", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(f"{run}/seen"))

    query = (
        stream_messages(spark, common.MAIN_TOPIC, path=dump_glob(tables_dir)).writeStream
        .foreachBatch(action).option("checkpointLocation", f"{run}/checkpoint")
        .trigger(processingTime=f"{interval_seconds} seconds").start()
    )
    run_to_completion(query, timed=True)
    seen = spark.read.parquet(f"{run}/seen")
    return seen.groupBy(*P.COORDS).agg(F.count_distinct("batch").alias("batches"))


def key_exposure_check(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Whether the anonymisation key shows in the plans of an anonymising job.

    Builds the anonymised record plan over the feed and searches every
    explain mode's text, the session's settings and the error of a failing
    decryption for the key and its hex form. One row per place looked at,
    ``exposed`` false when clean.
    """
    k = common.key(spark, key)
    lay = common.layout(spark, tables_dir)
    plan = anonymize_table(P.parse_lenient(common.messages(spark, tables_dir), lay), "y", k, lay.key_column)
    forms = [k, k.encode("utf-8").hex(), k.encode("utf-8").hex().upper()]
    rows = []
    for mode in ("simple", "extended", "codegen", "cost", "formatted"):
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            plan.explain(mode)
        rows.append((f"plan:{mode}", any(f in buf.getvalue() for f in forms)))
    settings = " ".join(f"{a}={b}" for a, b in [*spark.sparkContext.getConf().getAll(), *spark.conf.getAll.items()] if a != KEY_CONF)
    rows.append(("settings", any(f in settings for f in forms)))
    # Decrypting the feed's clear subscriber texts without the try form fails;
    # the error text is what an operator would see in a failed job.
    failing = P.parse_lenient(common.messages(spark, tables_dir), lay, only=[lay.key_column]).select(
        F.aes_decrypt(F.unbase64(F.col(lay.key_column).cast("string")), hidden_key(k), F.lit("ECB"), F.lit("PKCS"))
    )
    try:
        failing.write.format("noop").mode("overwrite").save()
        message = ""
    except Exception as error:
        message = str(error)
    rows.append(("error_message", any(f in message for f in forms)))
    return spark.createDataFrame(rows, "place string, exposed boolean")


def offset_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hourly batch and partition: positions and message count, written as a ledger table."""
    db = new_database(spark, "offset_ledger")
    ledger = O.offset_ledger(common.messages(spark, tables_dir))
    ledger.write.format("parquet").partitionBy("topic").saveAsTable(f"{db}.offset_ledger")
    return spark.table(f"{db}.offset_ledger").select(
        "topic", "partition", "batch_start", "from_offset", "until_offset", "messages")


def start_from_latest(spark: SparkSession, tables_dir: str, at: str = "2026-02-09 00:00:00",
                      topic: str = common.MAIN_TOPIC) -> DataFrame:
    """Messages a new run starting at ``at`` (UTC) reads, with each hourly batch's start recorded.

    Every partition starts at its first offset at or after ``at``; stored
    positions are not consulted. The positions of every batch read go to a
    ledger, so a later run can resume from them.
    """
    from flowetl.plans.positions import utc_instant

    msgs = common.messages(spark, tables_dir, topic)
    starts = O.start_positions_at(msgs, utc_instant(at)).select("partition", "from_offset")
    read = O.resume_from_offsets(msgs.select("topic", "partition", "offset", "timestamp"), starts)
    path = new_run_dir(spark, "start_from_latest")
    ledger = O.offset_ledger(read).withColumn("run", F.lit(run_name(path))).withColumn("batch", F.col("batch_start").cast("string"))
    write_ledger(ledger, f"{path}/ledger")
    return distinct_messages(read.select("topic", "partition", "offset"))
