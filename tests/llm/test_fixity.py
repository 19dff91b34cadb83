"""A tree comparison finds exactly the records that differ; the damage is made up for the tests."""

from pyspark.sql import functions as F

from flowetl.llm.fixity import audit, warc_record, warc_volumes


def test_damage_is_found(spark, small):
    pages = spark.read.parquet(f"{small}/pages.parquet").select("page_id", warc_record(F.col("page_id"), F.col("url"), F.col("html")).alias("record"))
    volumes = [tuple(r) for r in warc_volumes(pages, "page_id", volume_records=20).orderBy("volume", "offset").collect()]
    schema = "volume long, offset long, record binary"
    left, right = dict(((v, o), r) for v, o, r in volumes), dict(((v, o), r) for v, o, r in volumes)
    keys = list(left)
    right[keys[3]] = bytes(right[keys[3]])[:-1] + b"?"
    del right[keys[10]], left[keys[40]]
    left[77, 1 << 33] = b"a far record in a volume of its own"
    expected = {(*keys[3], "changed"), (*keys[10], "missing_right"), (*keys[40], "missing_left"), (77, 1 << 33, "missing_right")}
    a, b = (spark.createDataFrame([(*k, r) for k, r in x.items()] + [(None, 1, b"x"), (1, None, b"y")], schema) for x in (left, right))
    assert {tuple(r) for r in audit(a, b).collect()} == expected
    assert audit(a, a.union(a.where("false"))).count() == 0
    assert audit(a.where("false"), b.where("false")).count() == 0
    assert audit(a.where("volume = 77"), a.where("volume = 77").union(a.where("volume = 77"))).count() == 1  # one record twice
