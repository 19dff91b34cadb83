"""Streaming ingest: restarts, replays after a crash, empty batches and sinks."""

import datetime as dt
import os
import tempfile

import pytest
from flowetl.layout import FLOW
from flowetl.sinks.files import read_batch_folders
from flowetl.sources.messages import ENVELOPE, stream_messages
from flowetl.streaming.ingest import IngestJob, run_to_completion

TOPIC = "mobile-flows"
# A made-up flow record; the subscriber number and addresses are invented for the tests.
FIELDS = ("1,198.51.100.1,80,0,{end},{end},0,55566,2,internet,cat,350000000000013,7,203.0.113.1,text/html,"
          "18523,en,,http://example.org/,GET,200,/x,UA,001010000000013,37044,1,0,{msisdn},18522,1,0.5,0.25,"
          "0.75,1.0,EUTRAN,example.com,web,203.0.113.2,cell13,6,192.0.2.14,1024,mobile,site1,{date}")


def payload(date="2026-02-03", msisdn="15550100001", end=1770076800):
    return FIELDS.format(date=date, msisdn=msisdn, end=end).encode()


def message(partition, offset, value, ts=dt.datetime(2026, 2, 3, 12)):
    return (b"k", value, TOPIC, partition, offset, ts)


def write_input(spark, folder, rows):
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(folder)


def job(run, **kw):
    base = dict(topic=TOPIC, checkpoint=f"{run}/cp", output=f"{run}/out", quarantine_path=f"{run}/q",
                ledger_path=f"{run}/ledger", layout=FLOW)
    base.update(kw)
    return IngestJob(**base)


def ingest(spark, j, folder):
    run_to_completion(j.start(spark, stream_messages(spark, TOPIC, path=folder)))


@pytest.fixture
def run():
    return tempfile.mkdtemp(prefix="ingest-")


def test_restart_reads_only_new_files(spark, run):
    folder = f"{run}/in"
    write_input(spark, folder, [message(0, o, payload()) for o in range(5)])
    ingest(spark, job(run), folder)
    write_input(spark, folder, [message(0, o, payload()) for o in range(5, 8)])
    ingest(spark, job(run), folder)
    out = read_batch_folders(spark, f"{run}/out")
    assert out.count() == 8
    ledger = spark.read.parquet(f"{run}/ledger")
    assert sorted((r.batch_id, r.from_offset, r.until_offset) for r in ledger.collect()) == [(0, 0, 5), (1, 5, 8)]


def test_crash_after_write_replays_without_duplicates(spark, run):
    folder = f"{run}/in"
    write_input(spark, folder, [message(0, o, payload()) for o in range(4)] + [message(0, 1, payload())])
    calls = []

    def crash(batch_id):
        calls.append(batch_id)
        raise RuntimeError("simulated crash after write")

    with pytest.raises(Exception):
        ingest(spark, job(run, after_write=crash), folder)
    assert calls == [0]
    assert read_batch_folders(spark, f"{run}/out").count() == 4
    ingest(spark, job(run), folder)
    out = read_batch_folders(spark, f"{run}/out")
    assert out.count() == 4


def test_table_sink_replay_and_new_checkpoint_refused(spark, run):
    folder = f"{run}/in"
    db = "ingest_test_" + os.path.basename(run).replace("-", "_")
    spark.sql(f"CREATE DATABASE {db} LOCATION '{run}/db'")
    table = f"{db}.flow_records"
    write_input(spark, folder, [message(0, o, payload()) for o in range(3)])
    crashed = []

    def crash_once(batch_id):
        if not crashed:
            crashed.append(batch_id)
            raise RuntimeError("simulated crash after write")

    with pytest.raises(Exception):
        ingest(spark, job(run, sink="table", parse="strict", output=table, after_write=crash_once), folder)
    ingest(spark, job(run, sink="table", parse="strict", output=table), folder)
    write_input(spark, folder, [message(1, o, payload(date="2026-02-04")) for o in range(2)])
    ingest(spark, job(run, sink="table", parse="strict", output=table), folder)
    rows = spark.table(table)
    assert rows.count() == 5
    assert rows.select("load_date").distinct().count() == 2
    with pytest.raises(RuntimeError, match="refusing new checkpoint"):
        job(run, sink="table", parse="strict", output=table, checkpoint=f"{run}/other").start(
            spark, stream_messages(spark, TOPIC, path=folder))


def test_all_rejected_batch_writes_no_files_but_advances_ledger(spark, run):
    folder = f"{run}/in"
    write_input(spark, folder, [message(0, 0, b"too,short"), message(0, 1, None)])
    ingest(spark, job(run), folder)
    assert not os.path.exists(f"{run}/out")
    ledger = spark.read.parquet(f"{run}/ledger").collect()
    assert [(r.from_offset, r.until_offset, r.messages) for r in ledger] == [(0, 2, 2)]
    reasons = sorted(r.reason for r in spark.read.parquet(f"{run}/q").collect())
    assert reasons == ["null_payload", "too_few_fields"]


def test_batch_spanning_midnight(spark, run):
    folder = f"{run}/in"
    write_input(spark, folder, [message(0, 0, payload(date="2026-02-03")), message(0, 1, payload(date="2026-02-04"))])
    ingest(spark, job(run), folder)
    per_row = read_batch_folders(spark, f"{run}/out")
    assert sorted(r.load_date for r in per_row.collect()) == ["2026-02-03", "2026-02-04"]
    ingest(spark, job(f"{run}/first", date_from="first_row"), folder)
    first = read_batch_folders(spark, f"{run}/first/out")
    assert sorted(r.load_date for r in first.collect()) == ["2026-02-03", "2026-02-03"]


def test_new_checkpoint_keeps_older_folders(spark, run):
    folder = f"{run}/in"
    write_input(spark, folder, [message(0, 0, payload())])
    ingest(spark, job(run), folder)
    ingest(spark, job(run, checkpoint=f"{run}/cp2"), folder)
    out = spark.read.parquet(f"{run}/out")
    assert out.select("batch").distinct().count() == 2
    assert out.count() == 2


# Made-up key for the tests.
KEY = "fixture-key-0001"


def test_anonymised_mode_writes_tokens_only(spark, run):
    folder = f"{run}/in"
    write_input(spark, folder, [message(0, 0, payload(msisdn="15550100001"))])
    ingest(spark, job(run, anonymize="y", key=KEY, reports_path=f"{run}/reports"), folder)
    out = read_batch_folders(spark, f"{run}/out", anonymized=True)
    assert out.columns[-1] == "msisdn"
    assert [r.msisdn for r in out.collect()] == ["mbtBmsaenHxDUwzdSGg+EA=="]
    preview = spark.read.parquet(f"{run}/reports/preview")
    assert [r.msisdn for r in preview.collect()] == ["mbtBmsaenHxDUwzdSGg+EA=="]


def test_unknown_flag_stops_before_reading(spark, run):
    with pytest.raises(ValueError):
        job(run, anonymize="yes", key=KEY).check(spark)


def test_file_source_keeps_only_the_topic(spark, run):
    folder = f"{run}/in"
    write_input(spark, folder, [message(0, 0, payload()), (b"k", payload(), "other", 0, 0, dt.datetime(2026, 2, 3))])
    ingest(spark, job(run), folder)
    assert read_batch_folders(spark, f"{run}/out").count() == 1


def test_many_batches_over_dump_files(spark, small, run):
    folder = f"{run}/in"
    dump = spark.read.parquet(f"{small}/flow_messages.parquet")
    dump.repartition(4, "partition").write.parquet(folder)
    j = job(run, parse="strict", sink="folders")
    query = j.start(spark, stream_messages(spark, TOPIC, path=folder, max_files_per_trigger=1))
    run_to_completion(query)
    ledger = spark.read.parquet(f"{run}/ledger")
    assert ledger.select("batch_id").distinct().count() > 1
    out = read_batch_folders(spark, f"{run}/out")
    from flowetl.plans import feed

    want = feed.parse_strict(spark, small).where("topic = 'mobile-flows'").count()
    assert out.count() == want
    rejected = spark.read.parquet(f"{run}/q").select("topic", "partition", "offset").distinct().count()
    messages = dump.where("topic = 'mobile-flows'").select("topic", "partition", "offset").distinct().count()
    assert want + rejected == messages


def test_copies_in_later_batches_count_once(spark, run):
    folder = f"{run}/in"
    write_input(spark, folder, [message(0, i, payload()) for i in range(5)])
    ingest(spark, job(run), folder)
    write_input(spark, folder, [message(0, i, payload()) for i in range(3, 8)])
    ingest(spark, job(run), folder)
    assert read_batch_folders(spark, f"{run}/out").count() == 8


def test_fail_mode_stops_and_commits_nothing(spark, run):
    folder = f"{run}/in"
    write_input(spark, folder, [message(0, 0, payload()), message(0, 1, payload().replace(b",55566,", b",n/a,"))])
    with pytest.raises(Exception):
        ingest(spark, job(run, parse="strict", on_error="fail"), folder)
    assert not os.path.exists(f"{run}/out")
    assert not os.path.exists(f"{run}/cp/commits/0")


def test_large_batches_are_neither_shuffled_for_copies_nor_kept(spark, run, monkeypatch):
    """Made-up messages of which one has a copy; only that one is dealt out, and the split fields are not persisted."""
    from flowetl.sources import messages
    from flowetl.streaming import ingest as module

    dealt, kept, whole, split = [], [], messages.distinct_payloads, module.with_fields
    monkeypatch.setattr(messages, "distinct_payloads", lambda df: dealt.append(df.count()) or whole(df))
    monkeypatch.setattr(module, "with_fields", lambda *a, **b: kept.append(split(*a, **b)) or kept[-1])
    monkeypatch.setattr(module, "write_batch_folders", lambda *a, f=module.write_batch_folders, **b: kept.append(kept[0].is_cached) or f(*a, **b))
    rows = [message(o % 3, o, payload()) for o in range(30)] + [message(1, 4, payload()), message(0, 99, b"short")]
    write_input(spark, f"{run}/in", rows)
    j = job(run, rebalance=True)
    ingest(spark, j, f"{run}/in")
    assert dealt == [2] and kept[1:] == [False]
    assert read_batch_folders(spark, j.output).count() == 30
    assert [r.reason for r in spark.read.parquet(j.quarantine_path).collect()] == ["too_few_fields"]
    ledger = {r.partition: r.messages for r in spark.read.parquet(j.ledger_path).collect()}
    assert ledger == {0: 11, 1: 10, 2: 10}


def test_large_batches_are_read_once_for_refusals_and_not_for_the_ledger(spark, run, monkeypatch):
    """Made-up messages with copies in one batch and in the next, accepted and refused ones."""
    from flowetl.streaming import ingest as module

    scans = {}

    def write(rows, path, whole=module.write_ledger):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        scans.setdefault(os.path.basename(path), []).append(plan.count("LogicalRDD [key#"))
        whole(rows, path)

    monkeypatch.setattr(module, "write_ledger", write)
    j = job(run, rebalance=True)
    for offsets in (range(6), range(4, 9)):
        rows = [message(0, o, payload() if o % 2 else b"short") for o in offsets]
        write_input(spark, f"{run}/in", rows + rows[-2:])
        ingest(spark, j, f"{run}/in")
    assert scans == {"q": [1, 1], "ledger": [0, 0]}
    assert read_batch_folders(spark, j.output).count() == 4
    refused = spark.read.parquet(j.quarantine_path).collect()
    assert sorted((r.offset, r.reason, r.field_count) for r in refused) == [(o, "too_few_fields", 1) for o in (0, 2, 4, 6, 8)]
    ledger = spark.read.parquet(j.ledger_path).orderBy("batch_id").collect()
    assert [(r.from_offset, r.until_offset, r.messages) for r in ledger] == [(0, 6, 6), (6, 9, 3)]
