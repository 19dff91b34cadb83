"""The flow table that live ingests, backfills and maintenance share.

It is a Parquet catalog table partitioned by load date. Every record keeps
the coordinates of its message, and so does every refusal in the rejection
table beside it. A writer can therefore tell which messages the table holds
and add only the others: a batch that is delivered again, an archive that
overlaps the live feed or a backfill that runs twice repeats no record.

One writer at a time: stop the ingest before a backfill or a rewrite.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowetl.layout import FLOW, Layout
from flowetl.operators.joins import BROADCAST_ROWS
from flowetl.operators.parse import parse_lenient, quarantine, realigned, rejections, strict_records, with_fields
from flowetl.operators.privacy import anonymize_table
from flowetl.sinks.rewrite import finish_rewrite, rewrite_dates, table_properties
from flowetl.sinks.tables import SHORT_METHODS, session_settings, table_exists
from flowetl.sources.messages import COORDINATES, distinct_messages
from flowetl.workspace import new_run_dir

CHECKPOINT_PROPERTY = "flowetl.checkpoint"
LISTED = 200  # partitions or load dates that a filter names one by one; beyond that only their range, or none
REFUSAL_COLUMNS = "`topic` string, `partition` int, `offset` bigint, `field_count` int, `bad_columns` array<string>, `reason` string"


def rejection_table(table: str) -> str:
    """Name of the table that keeps the refused messages of a flow table."""
    return f"{table}_rejected"


def create_flow_table(spark: SparkSession, table: str, layout: Layout = FLOW, anonymized: bool = False,
                      checkpoint: str | None = None) -> None:
    """Create a flow table and its rejection table where they are missing.

    The table is partitioned by the layout's date column, if it has one. A
    streaming ingest gives its ``checkpoint``, which is recorded in the same
    statement, so a crash can't leave the table without its owner.
    """
    columns = [(c.name, c.dtype) for c in layout.columns if c.name != layout.date_column]
    if anonymized:
        columns = [c for c in columns if c[0] != layout.key_column] + [(layout.key_column, "string")]
    columns += [("topic", "string"), ("partition", "int"), ("offset", "bigint")]
    dated = layout.date_column in layout.names
    text = ", ".join(f"`{n}` {t}" for n, t in columns) + (f", `{layout.date_column}` string" if dated else "")
    owner = f" TBLPROPERTIES ('{CHECKPOINT_PROPERTY}' = '{checkpoint}')" if checkpoint else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({text}) USING parquet"
              + (f" PARTITIONED BY (`{layout.date_column}`)" if dated else "") + owner)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {rejection_table(table)} ({REFUSAL_COLUMNS}) "
              "USING parquet PARTITIONED BY (`reason`)")


def claim_flow_table(spark: SparkSession, table: str, checkpoint: str) -> None:
    """Tie a flow table to the checkpoint of one streaming ingest; refuse a second one.

    A new checkpoint starts at other positions, so messages in between would
    be missing without notice. A table that a backfill created has no owner
    yet and takes this one. Files that a crash left in folders the catalog
    doesn't know are registered first, so the next batch sees their records.
    """
    if not table_exists(spark, table):
        return
    if not set(COORDINATES) <= set(spark.table(table).columns):
        raise RuntimeError(f"table {table} does not keep message coordinates; refusing to stream into it")
    owner = table_properties(spark, table).get(CHECKPOINT_PROPERTY)
    if owner is None:
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{CHECKPOINT_PROPERTY}' = '{checkpoint}')")
    elif owner != checkpoint:
        raise RuntimeError(f"table {table} belongs to checkpoint {owner}; refusing new checkpoint {checkpoint}")
    _finish_rewrites(spark, table)
    for each in (table, rejection_table(table)):
        if table_exists(spark, each) and _partition_columns(spark, each):
            spark.sql(f"ALTER TABLE {each} RECOVER PARTITIONS")


def _finish_rewrites(spark: SparkSession, table: str) -> None:
    finish_rewrite(spark, table)
    finish_rewrite(spark, rejection_table(table), "reason")


def _partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def read_flow_table(spark: SparkSession, table: str, date_column: str = "load_date") -> DataFrame:
    """A flow table with its empty load dates, which the catalog keeps as null partitions."""
    spark.catalog.refreshTable(table)
    rows = spark.table(table)
    return rows.withColumn(date_column, F.coalesce(date_column, F.lit(""))) if date_column in rows.columns else rows


def _overlap(records: DataFrame, date_column: str | None) -> Column | None:
    """A filter for stored rows that may be the same messages as ``records``; None if there are no records.

    Copies of a message have the same load date and lie in the batch's range
    of offsets, so the scan opens only those folders and row groups.
    """
    dates = F.collect_set(date_column) if date_column else F.array()
    extents = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("low"), F.max("offset").alias("high"), dates.alias("dates")).collect()
    if not extents:
        return None
    found = F.col("offset").between(min(e.low for e in extents), max(e.high for e in extents))
    if len(extents) <= LISTED:
        each = [(F.col("topic") == e.topic) & (F.col("partition") == e.partition) & F.col("offset").between(e.low, e.high) for e in extents]
        found = each[0]
        for one in each[1:]:
            found = found | one
    held = {d for e in extents for d in e.dates}
    if date_column and len(held) <= LISTED:
        found = found & (F.col(date_column).isin(sorted(held)) | (F.col(date_column).isNull() if "" in held else F.lit(False)))
    return found


def stored_copies(records: DataFrame, table: str) -> DataFrame | None:
    """Coordinates in ``table`` that may belong to ``records``; None if there are no records."""
    spark = records.sparkSession
    dates = [c for c in _partition_columns(spark, table) if c in records.columns]
    near = _overlap(records, dates[0] if dates else None)
    if near is None:
        return None
    spark.catalog.refreshTable(table)
    return spark.table(table).where(near).select(*COORDINATES)


def append(records: DataFrame, table: str, rebalance: bool = False) -> None:
    """Append records that the table lacks; with ``rebalance``, in files of the advisory size for each load date."""
    dates = _partition_columns(records.sparkSession, table)
    rows = records.select(*records.sparkSession.table(table).columns)
    with session_settings(records.sparkSession, SHORT_METHODS):
        (rows.hint("rebalance", *dates) if rebalance and dates else rows).write.insertInto(table)


def add_absent(records: DataFrame, table: str, rebalance: bool = False) -> None:
    """Append the records whose messages the table doesn't hold; ``records`` have coordinates and hold each message once.

    With ``rebalance``, for large batches, they are kept for the duration, so
    that parsing happens once. A small batch is compared and written in one job.
    """
    if not rebalance:
        copies = stored_copies(records, table)
        if copies is not None:
            append(records.join(copies, COORDINATES, "left_anti"), table)
        return
    with session_settings(records.sparkSession, SHORT_METHODS):
        kept = records.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            add_unstored(kept, table)
        finally:
            kept.unpersist()


def add_unstored(records: DataFrame, table: str) -> None:
    """As :func:`add_absent` with ``rebalance``, for records that are cheap to read several times.

    Coordinates alone tell whether anything is stored or missing, so whole
    records are shuffled for the comparison only if the table holds very many
    of their neighbours and lacks some of them.
    """
    copies = stored_copies(records, table)
    if copies is None:
        return
    if not copies.isEmpty():
        if records.select(*COORDINATES).join(copies, COORDINATES, "left_anti").isEmpty():
            return  # as after a restart that delivers a whole batch again; the neighbours need no count then
        records = records.join(F.broadcast(copies) if copies.count() <= BROADCAST_ROWS else copies, COORDINATES, "left_anti")
    append(records, table, rebalance=True)


def add_missing_messages(messages: DataFrame, table: str, layout: Layout = FLOW, parse: str = "strict", flag: str = "n",
                         key: str | None = None) -> None:
    """Load from an archive the messages that neither a flow table nor its rejection table holds.

    Which ones are missing is found from coordinates alone, so payloads are
    read only for those, and running it again changes nothing. Copies in the
    archive count once. ``parse`` is ``"strict"`` or ``"lenient"``; ``flag``
    and ``key`` anonymise as in :func:`anonymize_table`.
    """
    spark = messages.sparkSession
    _finish_rewrites(spark, table)
    wanted = messages.select(*COORDINATES).distinct()
    held = [copies for each in (table, rejection_table(table)) if (copies := stored_copies(wanted, each)) is not None and not copies.isEmpty()]
    new = messages.select(*COORDINATES, "value")
    missing = None
    if held:
        missing = wanted
        for copies in held:
            missing = missing.join(copies, COORDINATES, "left_anti")
        path = new_run_dir(spark, "missing_messages")
        missing.write.parquet(path)
        missing = spark.read.schema(wanted.schema).parquet(path)
        if missing.isEmpty():
            return
        new = new.join(missing, COORDINATES, "left_semi")
    # Refused messages are picked out before copies are dropped, so only their narrow rows are shuffled.
    if parse == "strict":
        records = strict_records(with_fields(distinct_messages(new)), layout)
        refused = rejections(with_fields(messages.select(*COORDINATES, "value")), layout)
    else:
        records = parse_lenient(distinct_messages(new), layout)
        refused = quarantine(messages.select(*COORDINATES, "value"), layout.width)
    if missing is not None:
        refused = refused.join(missing, COORDINATES, "left_semi")
    append(anonymize_table(records, flag, key, layout.key_column), table, rebalance=True)
    append(distinct_messages(refused), rejection_table(table))


def recover_shifted_messages(messages: DataFrame, table: str, layout: Layout = FLOW, text_field: int = 22) -> DataFrame:
    """Move refused messages whose fields unquoted commas had shifted from the rejection table into the flow table.

    ``messages`` is the archive; only those that the rejection table names as
    too long with bad numbers are read from it. Returns the recovered records
    with their coordinates. What stays unreadable stays refused, and running
    it again changes nothing.
    """
    spark = messages.sparkSession
    _finish_rewrites(spark, table)
    refused = read_flow_table(spark, rejection_table(table)).where("reason = 'bad_number'")
    shifted = messages.join(refused.where(F.col("field_count") > layout.width).select(*COORDINATES), COORDINATES, "left_semi")
    found = strict_records(realigned(with_fields(distinct_messages(shifted.select(*COORDINATES, "value"))), layout.width, text_field), layout)
    path = new_run_dir(spark, "recovered_messages")
    found.write.parquet(path)
    recovered = spark.read.schema(found.schema).parquet(path)
    if not recovered.isEmpty():
        add_unstored(recovered, table)
        rewrite_dates(rejection_table(table), ["bad_number"], refused.join(recovered, COORDINATES, "left_anti"), "reason")
    return recovered


def load_original_folders(spark: SparkSession, root: str, table: str, date_field: str = "ld_date", date_column: str = "load_date") -> None:
    """Load Parquet folders of earlier jobs, however they are nested or named, into a flow table.

    Each record goes to the load date that it holds itself. Such files keep no
    message coordinates, so a record is known by its file's path below
    ``root`` and its row there; loading the same folders again adds nothing,
    and the folders stay as they are.
    """
    _finish_rewrites(spark, table)
    names = {c.name: c.dataType for c in spark.table(table).schema}
    fields = ", ".join(f"`{date_field if n == date_column else n}` {t.simpleString()}" for n, t in names.items() if n not in COORDINATES)
    files = spark.read.schema(fields).option("recursiveFileLookup", "true").parquet(root)
    below = F.element_at(F.split(F.col("_metadata.file_path"), F.lit(f"/{root.rstrip('/').rsplit('/', 1)[1]}/"), 2), -1)
    rows = files.select("*", below.alias("topic"), F.lit(0).alias("partition"), F.col("_metadata.row_index").alias("offset"))
    add_unstored(rows.withColumnRenamed(date_field, date_column), table)
