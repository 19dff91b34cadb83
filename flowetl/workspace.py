"""Where jobs keep checkpoints, ledgers and scratch output.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor sees it and it survives the
loss of any one machine. Each run takes a fresh sub-folder of its own.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Without one, jobs in local mode use a folder inside the catalog's
    warehouse. On a cluster that may be a local folder, so they stop.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_flowetl_work"
        log.warning("spark.checkpoint.dir is not set; using %s", base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of ``purpose``."""
    return f"{shared_dir(spark)}/flowetl/{purpose}/{uuid.uuid4().hex}"


def new_database(spark: SparkSession, purpose: str) -> str:
    """Create a fresh catalog database stored in a new run folder; return its name."""
    location = new_run_dir(spark, purpose)
    name = f"flowetl_{purpose}_{location.rsplit('/', 1)[1]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name
