"""Layout checks on hand-made layouts."""

import pytest

from flowetl.layout import FLOW, LEGACY, load_layout
from flowetl.operators.settings import validate_layout


def layouts(spark, rows):
    return spark.createDataFrame(rows, "layout string, ordinal int, column_name string, field_index int, data_type string")


def test_problems_of_a_broken_layout(spark):
    rows = [("bad", 1, "a", 0, "int"), ("bad", 2, "a", 1, "bigint"), ("bad", 4, "c", 3, "decimal"),
            ("bad", 5, "d", 3, "string"), ("bad", 6, "e", None, "string"),
            ("ok", 1, "x", 0, "string"), ("ok", 2, "y", 1, "float"), ("ok", 2, "y", 1, "float")]
    got = {r.layout: (r.columns, r.width, r.problems) for r in validate_layout(layouts(spark, rows)).collect()}
    assert got["ok"] == (2, 2, [])
    assert got["bad"] == (5, 4, ["bad_type:c", "duplicate_name:a", "field_read_twice:3", "field_unread:2", "ordinal_gap"])


def test_presets_match_their_rules():
    assert FLOW.width == 45 and FLOW.problems() == []
    assert LEGACY.problems() == ["field_read_twice:1", "field_unread:10"]


def test_unusable_layout_is_refused(spark):
    rows = [("bad", 1, "a", 0, "int"), ("bad", 2, "a", 1, "int")]
    with pytest.raises(ValueError, match="duplicate_name"):
        load_layout(layouts(spark, rows), "bad")
    with pytest.raises(ValueError, match="not found"):
        load_layout(layouts(spark, rows), "missing")
