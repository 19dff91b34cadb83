"""Where jobs put their output, and which key they use, when the setting for it is there or missing."""

import pytest

from flowetl.plans.common import EXAMPLE_KEY, key, preview_key
from flowetl.workspace import new_run_dir, shared_dir


class Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class Context:
    def __init__(self, checkpoint, master):
        self.checkpoint = checkpoint
        self.master = master

    def getCheckpointDir(self):
        return self.checkpoint


class Session:
    """Stands in for a SparkSession: only the settings these helpers read."""

    def __init__(self, conf, checkpoint=None, master="local[2]"):
        self.conf = Conf(conf)
        self.sparkContext = Context(checkpoint, master)


def test_uses_the_checkpoint_setting():
    s = Session({"spark.checkpoint.dir": "hdfs://nn/ckpt/", "spark.sql.warehouse.dir": "hdfs://nn/wh"})
    assert shared_dir(s) == "hdfs://nn/ckpt"
    a, b = new_run_dir(s, "job"), new_run_dir(s, "job")
    assert a.startswith("hdfs://nn/ckpt/flowetl/job/") and a != b


def test_falls_back_to_context_then_warehouse():
    assert shared_dir(Session({"spark.sql.warehouse.dir": "s3://b/wh"}, checkpoint="s3://b/cp")) == "s3://b/cp"
    assert shared_dir(Session({"spark.sql.warehouse.dir": "s3://b/wh/"})) == "s3://b/wh/_flowetl_work"


def test_clusters_need_both_settings():
    cluster = Session({"spark.sql.warehouse.dir": "file:/wh"}, master="yarn")
    with pytest.raises(ValueError, match="checkpoint"):
        shared_dir(cluster)
    with pytest.raises(ValueError, match="key"):
        key(cluster)
    assert key(cluster, "given") == "given"
    assert key(Session({})) == EXAMPLE_KEY


def test_clear_ingest_needs_no_key():
    cluster = Session({}, master="yarn")
    assert preview_key(cluster) is None
    assert preview_key(cluster, "given") == "given"
    assert preview_key(Session({})) == EXAMPLE_KEY
