"""Shared inputs of the ready-made jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from flowetl.functions.crypto import KEY_CONF
from flowetl.layout import Layout, load_layout
from flowetl.sources.messages import read_messages, read_table

MAIN_TOPIC = "mobile-flows"

# Key of the bundled example reports in local mode when no key is configured in
# spark.flowetl.anonymize.secret. It is public, so jobs on a cluster refuse it.
EXAMPLE_KEY = "fixture-key-0001"

log = logging.getLogger(__name__)


def messages(spark: SparkSession, tables_dir: str, topic: str | None = MAIN_TOPIC) -> DataFrame:
    return read_messages(spark, tables_dir, topic)


_LAYOUTS: dict[tuple[str, str, str], Layout] = {}


def layout(spark: SparkSession, tables_dir: str, name: str = "flow") -> Layout:
    """The named layout of the folder's ``record_layouts`` table, loaded once per application."""
    key = (spark.sparkContext.applicationId, tables_dir.rstrip("/"), name)
    if key not in _LAYOUTS:
        _LAYOUTS[key] = load_layout(read_table(spark, tables_dir, "record_layouts"), name)
    return _LAYOUTS[key]


def key(spark: SparkSession, given: str | None = None) -> str:
    """The anonymisation key: given, configured or, in local mode alone, the public example key."""
    if given is None:
        given = spark.conf.get(KEY_CONF, None)
    if given is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"no anonymisation key: set {KEY_CONF}")
        log.warning("no key in %s; using the public example key", KEY_CONF)
        given = EXAMPLE_KEY
    return given


def preview_key(spark: SparkSession, given: str | None = None) -> str | None:
    """The key for the previews of an ingest of clear records; without one, on a cluster, they leave the subscriber out."""
    local = spark.sparkContext.master.startswith("local")
    return key(spark, given) if local or given is not None else spark.conf.get(KEY_CONF, None)
