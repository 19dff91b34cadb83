"""The flow table shared by live ingest, backfill and maintenance, on made-up messages."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from flowetl.functions.crypto import encrypt_column
from flowetl.layout import FLOW
from flowetl.operators import maintenance
from flowetl.sinks import flow_table, rewrite
from flowetl.sinks.flow_table import add_absent, add_missing_messages, create_flow_table, read_flow_table, rejection_table
from flowetl.sinks.tables import SHORT_METHODS, session_settings, table_exists
from flowetl.sources.messages import ENVELOPE
from flowetl.streaming.ingest import recorded_blocks
from tests.test_streaming import ingest, job, message, payload, write_input

OLD, NEW = "fixture-key-0001", "fixture-key-0002"  # made-up keys for the tests


def flow(date, **values):
    """A record; an empty load date needs a field after it, as trailing empty fields don't count."""
    return payload(date=date or ",newer field", **values)


@pytest.fixture
def run():
    return tempfile.mkdtemp(prefix="flow-table-")


@pytest.fixture
def table(spark, run):
    db = "flow_table_" + os.path.basename(run).replace("-", "_")
    spark.sql(f"CREATE DATABASE {db} LOCATION '{run}/db'")
    return f"{db}.flow_records"


def offsets(spark, table):
    return sorted((r.partition, r.offset) for r in read_flow_table(spark, table).collect())


def data_files(run):
    return [os.path.join(folder, f) for folder, _, files in os.walk(f"{run}/db") for f in files if f.endswith(".parquet")]


def test_backfill_adds_only_what_the_live_ingest_missed(spark, run, table):
    rows = [message(0, o, flow(date=["2026-02-03", "", "2026-02-04"][o % 3])) for o in range(12)] + [message(1, 0, b"short"), message(1, 1, None)]
    live = job(run, sink="table", parse="strict", output=table)
    write_input(spark, f"{run}/in", rows[:4] + rows[12:13])
    ingest(spark, live, f"{run}/in")
    archive = spark.createDataFrame(rows[:9] + rows[:2] + rows[12:], ENVELOPE)
    for _ in range(2):
        add_missing_messages(archive, table)
        assert offsets(spark, table) == [(0, o) for o in range(9)] and offsets(spark, rejection_table(table)) == [(1, 0), (1, 1)]
    write_input(spark, f"{run}/in", rows[8:12])
    ingest(spark, live, f"{run}/in")
    assert offsets(spark, table) == [(0, o) for o in range(12)]
    assert Counter(r.load_date for r in read_flow_table(spark, table).collect()) == {"2026-02-03": 4, "": 4, "2026-02-04": 4}


def test_live_ingest_goes_on_with_a_backfilled_table(spark, run, table):
    create_flow_table(spark, table)
    add_missing_messages(spark.createDataFrame([message(0, 0, payload())], ENVELOPE), table)
    write_input(spark, f"{run}/in", [message(0, o, payload()) for o in range(3)])
    ingest(spark, job(run, sink="table", parse="strict", output=table), f"{run}/in")
    assert offsets(spark, table) == [(0, 0), (0, 1), (0, 2)]


def filled(spark, table, parts=3):
    create_flow_table(spark, table)
    for part in range(parts):
        rows = [message(part, o, flow(date=["2026-02-03", "", "2026/02/04"][o % 3], msisdn=str(100 + o % 4))) for o in range(12)]
        add_missing_messages(spark.createDataFrame(rows, ENVELOPE), table)


def stop_at(monkeypatch, moment):
    """Stop the next rewrite before its contents are ready, or between ready and the switch."""
    real = rewrite.finish_rewrite
    calls = []

    def stopped(spark, table, *more):
        calls.append(table)
        if len(calls) == moment:
            raise RuntimeError("simulated stop")
        real(spark, table, *more)

    monkeypatch.setattr(rewrite, "finish_rewrite", stopped)


def test_compaction_survives_a_stop(spark, run, table, monkeypatch):
    filled(spark, table)
    before = offsets(spark, table)
    with monkeypatch.context() as patch:
        stop_at(patch, 2)
        with pytest.raises(RuntimeError):
            maintenance.compact_table(spark, table)
    assert table_exists(spark, f"{table}_rewrite")
    maintenance.compact_table(spark, table)
    assert offsets(spark, table) == before and not table_exists(spark, f"{table}_rewrite")
    assert {r.files for r in maintenance.files_by_date(spark, table).collect()} == {1}
    add_missing_messages(spark.createDataFrame([message(9, 0, payload())], ENVELOPE), table)
    assert offsets(spark, table) == [*before, (9, 0)]


def test_erasure_rewrites_only_the_dates_of_the_subscriber(spark, run, table):
    filled(spark, table)
    create_flow_table(spark, f"{table}_other")
    rows = [message(0, 0, flow(date="", msisdn="7")), message(0, 1, payload(msisdn="8")), message(0, 2, payload(msisdn="+07"))]
    add_missing_messages(spark.createDataFrame(rows, ENVELOPE), f"{table}_other")
    assert maintenance.erase_subscriber(spark, f"{table}_other", 7) == {"": 1, "2026-02-03": 1}
    assert offsets(spark, f"{table}_other") == [(0, 1)]
    assert maintenance.erase_subscriber(spark, f"{table}_other", 7) == {}
    assert sum(maintenance.erase_subscriber(spark, table, 101).values()) == 9
    for file in data_files(run):
        held = spark.read.parquet(file)
        assert "msisdn" not in held.columns or held.where("msisdn in (7, 101)").count() == 0


@pytest.mark.parametrize("moment", [None, 1, 2])
def test_rotation_converts_every_token_once(spark, run, table, monkeypatch, moment):
    create_flow_table(spark, table, anonymized=True)
    rows = [message(0, o, flow(date=["2026-02-03", ""][o % 2], msisdn=str(o % 3))) for o in range(9)]
    add_missing_messages(spark.createDataFrame(rows, ENVELOPE), table, flag="y", key=OLD)
    if moment:
        with monkeypatch.context() as patch:
            stop_at(patch, moment)
            with pytest.raises(RuntimeError):
                maintenance.rotate_token_key(spark, table, OLD, NEW)
    for _ in range(2):
        maintenance.rotate_token_key(spark, table, OLD, NEW)
        tokens = {str(n): t for n, t in spark.range(3).select("id", encrypt_column(F.col("id"), NEW)).collect()}
        assert {(r.offset, r.msisdn) for r in read_flow_table(spark, table).collect()} == {(o, tokens[str(o % 3)]) for o in range(9)}
    old = {r[0] for r in spark.range(3).select(encrypt_column(F.col("id"), OLD)).collect()}
    for file in data_files(run):
        held = spark.read.parquet(file)
        assert "msisdn" not in held.columns or not old & {r.msisdn for r in held.select("msisdn").collect()}


def test_a_late_batch_opens_only_its_own_blocks(spark, run):
    """Offsets of one partition in blocks 0 to 3, one batch for each block."""
    seen = f"{run}/ledger_seen"
    for batch in range(4):
        first = batch << 20
        write_input(spark, f"{run}/in", [message(0, first + o, payload()) for o in range(3)])
        ingest(spark, job(run), f"{run}/in")
    name = spark.read.parquet(seen).select("run").first()[0]
    late = spark.createDataFrame([("mobile-flows", 0, (1 << 20) + 1, 1)], "topic string, part int, offset long, block long")
    found = recorded_blocks(spark, seen, name, late, 4)
    opened = {r[0] for r in found.select(F.input_file_name()).collect()}
    assert len(opened) == 1 and "/block=1/" in opened.pop() and found.count() == 3
    assert recorded_blocks(spark, seen, name, late, 0) is None


def test_rewrites_are_copied_by_many_tasks_that_split_no_file(spark, table, monkeypatch):
    create_flow_table(spark, table)
    add_missing_messages(spark.createDataFrame([message(0, o, flow(f"2026-02-0{o % 8 + 1}")) for o in range(40)], ENVELOPE), table)
    monkeypatch.setattr(rewrite, "TASK_BYTES", 1)
    files = len(spark.table(table).inputFiles())
    with session_settings(spark, rewrite.whole_files(spark, table)):
        rows = spark.table(table).select(F.spark_partition_id().alias("task"), F.col("_metadata.file_path").alias("file")).distinct().collect()
    assert files == len(rows) == 8 and len({r.task for r in rows}) > 3


def test_files_are_looked_through_once_for_each_question(spark, table, monkeypatch):
    filled(spark, table)
    files = maintenance.files_by_date(spark, table)
    held = {r.date: (r.files, r.bytes) for r in files.collect()}
    assert files._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count(" Exchange ") == 1
    paths = spark.table(table).select("load_date", "_metadata.file_path", "_metadata.file_size").distinct().collect()
    assert held == {d: (sum(r[0] == d for r in paths), sum(r[2] for r in paths if r[0] == d)) for d in {r[0] for r in paths}} and None in held
    opened, real = [], type(spark).table
    monkeypatch.setattr(type(spark), "table", lambda session, name: opened.append(name) or real(session, name))
    maintenance.compact_table(spark, table)
    assert opened.count(f"{table}_rewrite") == 2  # for its files' dates and sizes, and to copy them


def test_stored_neighbours_are_read_once_for_a_batch_that_comes_again(spark, table, monkeypatch):
    create_flow_table(spark, table)
    add_missing_messages(spark.createDataFrame([message(0, o, flow("2026-02-03")) for o in range(40)], ENVELOPE), table)
    seen, real = spark.sparkContext.accumulator(0), flow_table.stored_copies

    def count(rows):
        for row in rows:
            seen.add(1)
            yield row

    def counted(records, name):
        copies = real(records, name)
        return spark.createDataFrame(copies.repartition(8).rdd.mapPartitions(count), copies.schema)

    monkeypatch.setattr(flow_table, "stored_copies", counted)
    flow_table.add_unstored(read_flow_table(spark, table), table)
    assert 40 <= seen.value < 60
    assert offsets(spark, table) == [(0, o) for o in range(40)]


def test_appended_records_are_computed_once(spark, table):
    create_flow_table(spark, table)
    add_missing_messages(spark.createDataFrame([message(0, o, flow("2026-02-03")) for o in range(6)], ENVELOPE), table)
    stored, seen = read_flow_table(spark, table), spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    later = spark.createDataFrame(stored.withColumn("offset", F.col("offset") + 3).collect(), stored.schema)
    add_absent(later.mapInArrow(count, later.schema), table, rebalance=True)
    assert seen.value == 6
    assert offsets(spark, table) == [(0, o) for o in range(9)]


def settings_used(monkeypatch, module):
    """The settings under which ``module`` writes, in order."""
    used, real = [], module.session_settings
    monkeypatch.setattr(module, "session_settings", lambda spark, settings: used.append(settings) or real(spark, settings))
    return used


def test_rewritten_dates_are_not_sorted(spark, table, monkeypatch):
    create_flow_table(spark, table)
    for start in (0, 3):
        add_missing_messages(spark.createDataFrame([message(0, start + o, flow("2026-02-03")) for o in range(3)], ENVELOPE), table)
    used = settings_used(monkeypatch, rewrite)
    maintenance.compact_table(spark, table)
    assert [int(s["spark.sql.maxConcurrentOutputFileWriters"]) for s in used] == [rewrite.OPEN_WRITERS] * 2
    assert offsets(spark, table) == [(0, o) for o in range(6)]


def test_records_are_typed_by_short_methods(spark, table, monkeypatch):
    create_flow_table(spark, table)
    used = settings_used(monkeypatch, flow_table)
    add_missing_messages(spark.createDataFrame([message(0, 0, flow("2026-02-03"))], ENVELOPE), table)
    assert SHORT_METHODS in used and offsets(spark, table) == [(0, 0)]


def test_ingest_keeps_no_typed_records(spark, run, table, monkeypatch):
    kept, real = [], DataFrame.persist
    monkeypatch.setattr(DataFrame, "persist", lambda df, *level: kept.append(df.columns) or real(df, *level))
    write_input(spark, f"{run}/in", [message(0, o, flow("2026-02-03")) for o in range(4)])
    ingest(spark, job(run, sink="table", parse="strict", output=table, rebalance=True), f"{run}/in")
    assert len(kept) == 1 and "total_octets" not in kept[0]
    assert offsets(spark, table) == [(0, o) for o in range(4)]
