"""Several ingest runs side by side, as a settings table describes them."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from flowetl.layout import FLOW, Layout
from flowetl.operators.settings import validate_settings
from flowetl.sinks.files import read_batch_folders
from flowetl.streaming.ingest import IngestJob, run_to_completion

log = logging.getLogger(__name__)
RESULT = "run_name string, started boolean, problems array<string>, topic string, anonymize boolean, records long"


def launch_runs(spark: SparkSession, settings: DataFrame, stream_of: Callable[[str], DataFrame], root: str,
                key: str | None = None, layout: Layout = FLOW) -> DataFrame:
    """Run the lenient ingest of every usable run in ``settings`` until its topic is read; one row per run.

    All settings are checked first, and a run with a problem reads nothing.
    The others run as separate streams, each with its own output, quarantine,
    ledger and checkpoint under ``root``. One that fails doesn't stop the
    others; its row says so in ``problems``. ``stream_of`` gives the message
    stream of a topic.
    """
    checked = validate_settings(settings).collect()
    jobs, queries, failed = {}, {}, {}
    for run in checked:
        if run.problems:
            continue
        folder = f"{root}/{run.run_name}"
        jobs[run.run_name] = job = IngestJob(
            topic=run.topic, checkpoint=f"{folder}/checkpoint", output=f"{folder}/{run.path.strip('/').rsplit('/', 1)[-1]}",
            quarantine_path=f"{folder}/quarantine", ledger_path=f"{folder}/ledger", group=run.group_id, layout=layout,
            anonymize="y" if run.anonymize else "n", key=key if run.anonymize else None, rebalance=True)
        try:
            queries[run.run_name] = job.start(spark, stream_of(run.topic))
        except Exception as error:
            failed[run.run_name] = error
    for name, query in queries.items():
        try:
            run_to_completion(query)
        except Exception as error:
            failed[name] = error
    rows = []
    for run in checked:
        problems, records = list(run.problems), 0
        if run.run_name in failed:
            log.error("run %s failed: %s", run.run_name, type(failed[run.run_name]).__name__)
            problems.append("run_failed")
        elif run.run_name in jobs:
            records = _written(spark, jobs[run.run_name], layout)
        rows.append((run.run_name, run.run_name in queries, problems, run.topic, run.anonymize, records))
    return spark.createDataFrame(rows, RESULT)


def _written(spark: SparkSession, job: IngestJob, layout: Layout) -> int:
    """Rows that a run wrote; a topic without accepted messages leaves no folder."""
    try:
        return read_batch_folders(spark, job.output, layout, job.anonymize == "y").count()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return 0
        raise
