"""Declarative record layouts: which payload field feeds which typed column.

A layout is data (column name, payload field, type), so the parsing
operators work for any delimited feed; the flow record is one preset. The
``record_layouts`` table carries the same information and can be loaded
with :func:`load_layout`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TYPES = ("int", "bigint", "float", "string", "timestamp")
NUMERIC_TYPES = ("int", "bigint", "float", "timestamp")


@dataclass(frozen=True)
class Column:
    name: str
    field: int | None  # zero-based payload field; None for a constant empty text
    dtype: str


@dataclass(frozen=True)
class Layout:
    name: str
    columns: tuple[Column, ...]
    date_column: str = "load_date"
    key_column: str = "msisdn"

    @property
    def width(self) -> int:
        """Number of payload fields the layout reads (largest field + 1)."""
        return max(c.field for c in self.columns if c.field is not None) + 1

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def spark_type(self, name: str) -> str:
        return next(c.dtype for c in self.columns if c.name == name)

    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.dtype}" for c in self.columns)

    def problems(self) -> list[str]:
        """Problems that make the layout unusable (see :func:`layout_problems`)."""
        return layout_problems([(c.name, c.field, c.dtype) for c in self.columns], list(range(1, len(self.columns) + 1)))


def layout_problems(rows, ordinals) -> list[str]:
    """Problems of a layout given (name, field, type) rows and their ordinals."""
    found = set()
    names = [r[0] for r in rows]
    for n in names:
        if names.count(n) > 1:
            found.add(f"duplicate_name:{n}")
    for n, _, t in rows:
        if t not in TYPES:
            found.add(f"bad_type:{n}")
    if sorted(ordinals) != list(range(1, len(rows) + 1)):
        found.add("ordinal_gap")
    fields = [r[1] for r in rows if r[1] is not None]
    for i in set(fields):
        if fields.count(i) > 1:
            found.add(f"field_read_twice:{i}")
    width = max(fields) + 1 if fields else 0
    for i in range(width):
        if i not in fields:
            found.add(f"field_unread:{i}")
    return sorted(found)


# The typed flow record: (column, zero-based payload field, type), in column order.
# Field 45 does not exist in the payload; `filename` is always the empty text.
FLOW_COLUMNS = [
    ("probe_id", 0, "int"),
    ("dst_ip", 1, "string"),
    ("dst_port", 2, "int"),
    ("egress_interface", 3, "int"),
    ("flow_end", 4, "timestamp"),
    ("flow_start", 5, "timestamp"),
    ("ingress_interface", 6, "int"),
    ("total_octets", 7, "bigint"),
    ("total_packets", 8, "bigint"),
    ("apn", 9, "string"),
    ("content_category", 10, "string"),
    ("device_id", 11, "bigint"),
    ("external_rtt", 12, "int"),
    ("ggsn", 13, "string"),
    ("http_content_type", 14, "string"),
    ("http_file_length", 15, "int"),
    ("http_language", 16, "string"),
    ("http_location", 17, "string"),
    ("http_referer", 18, "string"),
    ("http_method", 19, "string"),
    ("http_status", 20, "int"),
    ("http_url", 21, "string"),
    ("http_user_agent", 22, "string"),
    ("imsi", 23, "bigint"),
    ("in_octets", 24, "bigint"),
    ("in_packets", 25, "bigint"),
    ("internal_rtt", 26, "int"),
    ("msisdn", 27, "bigint"),
    ("out_octets", 28, "bigint"),
    ("out_packets", 29, "bigint"),
    ("qoe_in_external", 30, "float"),
    ("qoe_in_internal", 31, "float"),
    ("qoe_out_external", 32, "float"),
    ("qoe_out_internal", 33, "float"),
    ("radio_access_type", 34, "string"),
    ("server_hostname", 35, "string"),
    ("service", 36, "string"),
    ("sgsn", 37, "string"),
    ("user_location", 38, "string"),
    ("protocol", 39, "int"),
    ("src_ip", 40, "string"),
    ("src_port", 41, "int"),
    ("business_unit", 42, "string"),
    ("site_name", 43, "string"),
    ("filename", None, "string"),
    ("load_date", 44, "string"),
]

FLOW = Layout("flow", tuple(Column(*c) for c in FLOW_COLUMNS))

# The layout older tables were written with: content category repeats field 1.
LEGACY = Layout(
    "legacy",
    tuple(Column(n, 1 if n == "content_category" else f, t) for n, f, t in FLOW_COLUMNS),
)

PRESETS = {"flow": FLOW, "legacy": LEGACY}


def load_layout(record_layouts: DataFrame, name: str) -> Layout:
    """Build a layout from the rows of a ``record_layouts`` table.

    The table is metadata (one row per output column), so it is collected to
    build the parsing expressions. An unusable layout is refused.
    """
    rows = (
        record_layouts.where(F.col("layout") == name)
        .select("ordinal", "column_name", "field_index", "data_type")
        .dropDuplicates(["ordinal"])
        .orderBy("ordinal")
        .collect()
    )
    if not rows:
        raise ValueError(f"layout {name!r} not found")
    problems = layout_problems(
        [(r.column_name, r.field_index, r.data_type) for r in rows], [r.ordinal for r in rows]
    )
    fatal = [p for p in problems if not p.startswith(("field_read_twice", "field_unread"))]
    if fatal:
        raise ValueError(f"layout {name!r} is unusable: {fatal}")
    return Layout(name, tuple(Column(r.column_name, r.field_index, r.data_type) for r in rows))
