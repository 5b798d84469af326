"""Jobs over the delivered customer extracts: CSV ingest, batch checks, the
customer master, version history and linked identities."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import null_safe_equal_all, parse_day_first_date
from ..functions.constants import LOAD_COLUMNS, SOURCE_COLUMNS
from ..operators.components import connected_components
from ..operators.versions import latest_per_key, version_history
from ..sources import extract_csv
from ..sources.tables import read_table
from ..storage import SwitchedTables, run_table, shared_path, source_key
from .customers import VERSION_ORDER, curate_customers, type_customers

# Day of extract batch 0; batch N is dated N days later.
BATCH_EPOCH = dt.date(2014, 7, 1)
DEFAULT_UPSERT_BATCH = 30
MASTER_BUCKETS = 32

IDENTITY_COLUMNS = [
    "Year_Birth", "Education", "Marital_Status", "Income", "Kidhome", "Teenhome", "Dt_Customer",
]


# ------------------------------------------------------------------ CSV ingest


def _classified(spark: SparkSession, root: str) -> DataFrame:
    return extract_csv.classify_lines(read_table(spark, root, "extract_lines"))


def load_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store the typed rows and the quarantined rejects of CSV extract lines; return both read back.

    The load fails when a file's stored rows and rejects don't make up the lines
    that were delivered."""
    classified = extract_csv.classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects = run_table(extract_csv.rejected_lines(classified), "extract_line_rejects")
        rows = run_table(extract_csv.typed_rows(classified), "extract_rows")
        extract_csv.check_stored(classified.where(F.col("kind").isin("blank", "header")), rows, rejects, lines)
    finally:
        classified.unpersist()
    return rows, rejects


def extract_csv_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Parse CSV extract lines, store good rows and rejects, and return the good rows."""
    return load_lines(read_table(spark, root, "extract_lines"))[0]


def extract_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """CSV extract lines that cannot be parsed, with file, line, reason and text."""
    return extract_csv.rejected_lines(_classified(spark, root))


def extract_file_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file, lines by kind; fails when a file does not add up."""
    recon = extract_csv.reconcile_files(_classified(spark, root))
    bad = extract_csv.unreconciled(recon).select("source_file").limit(5).collect()
    if bad:
        raise ValueError(f"files do not reconcile: {[r.source_file for r in bad]}")
    return recon


# -------------------------------------------------------------- batch quality


def batch_quality(extracts: DataFrame, epoch: dt.date = BATCH_EPOCH) -> DataFrame:
    """Per batch: rows, exact copies, missing IDs and income, unparseable dates and
    rows delivered in a file dated after the batch.

    Rows are first grouped into distinct rows with their multiplicity (a shuffle
    by the whole row, which collapses re-sent files on the map side); the batch
    figures are weighted sums over that much smaller table.
    """
    distinct = extracts.groupBy(*extracts.columns).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    file_day = F.try_to_date(F.regexp_extract("source_file", r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd")
    batch_day = F.date_add(F.lit(epoch), F.col("batch_id"))
    bad_date = F.col("Dt_Customer").isNotNull() & parse_day_first_date("Dt_Customer").isNull()
    late = file_day > batch_day
    return distinct.groupBy("batch_id").agg(
        F.sum(n).alias("rows"),
        (F.sum(n) - F.count(F.lit(1))).alias("exact_copies"),
        F.sum(F.when(F.col("ID").isNull(), n).otherwise(0)).alias("null_ids"),
        F.count_distinct("ID").alias("distinct_ids"),
        F.sum(F.when(F.col("Income").isNull() | F.isnan("Income"), n).otherwise(0)).alias("missing_income"),
        F.sum(F.when(bad_date, n).otherwise(0)).alias("bad_dates"),
        F.sum(F.when(late, n).otherwise(0)).alias("late_rows"),
    )


def extract_batch_quality(spark: SparkSession, root: str) -> DataFrame:
    return batch_quality(read_table(spark, root, "customer_extracts"))


# ------------------------------------------------------------ customer master


def merge_batch(master: DataFrame, batch_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert one batch into the master by ID.

    Returns (actions, merged).  ``actions`` has one row per batch ID: 'insert' for
    a new ID, 'update' when the batch version is later than the master's and
    differs in a source column (NULL equals NULL, NaN equals NaN), otherwise
    'unchanged'.  ``merged`` keeps the later version of every ID.
    """
    batch = latest_per_key(batch_rows, "ID", VERSION_ORDER)
    cols = master.columns
    m = master.select(*[F.col(c).alias(f"m_{c}") for c in cols])
    joined = batch.join(m, F.col("ID") == F.col("m_ID"), "left")
    later = F.struct(*[F.col(c) for c in VERSION_ORDER]) > F.struct(*[F.col(f"m_{c}") for c in VERSION_ORDER])
    same = null_safe_equal_all([F.col(c) for c in SOURCE_COLUMNS], [F.col(f"m_{c}") for c in SOURCE_COLUMNS])
    action = (
        F.when(F.col("m_ID").isNull(), F.lit("insert"))
        .when(later & ~same, F.lit("update"))
        .otherwise(F.lit("unchanged"))
    )
    actions = joined.select("ID", action.alias("action"))
    merged = latest_per_key(master.unionByName(batch), "ID", VERSION_ORDER)
    return actions, merged


def upsert_stored(tables: SwitchedTables, rows: DataFrame, buckets: int = MASTER_BUCKETS) -> DataFrame | None:
    """Merge extract rows into the stored master, which lies in buckets of IDs.

    Only the buckets that the rows fall into are read and written anew.  Returns
    the action for every ID, or None when there are no rows.
    """
    bucket = F.pmod(F.xxhash64("ID"), F.lit(buckets))
    rows = rows.where(F.col("ID").isNotNull())
    # At most one value per bucket.
    touched = [str(r[0]) for r in rows.select(bucket).distinct().collect()]
    if not touched:
        return None
    master = tables.read("master", touched)
    master = rows.limit(0) if master is None else master.select(*rows.columns)
    actions, merged = merge_batch(master, rows)
    actions = run_table(actions, "upsert_actions")
    tables.write("master", merged.withColumn("part", bucket), touched)
    return actions


def upsert_batch(extracts: DataFrame, home: str, batch: int) -> DataFrame:
    """Merge extract batch ``batch`` into the master stored at ``home``; return the action per ID.

    Batches that the stored master lacks are merged first, so the first call builds it.
    Master and actions are switched together at the end: a merge that fails leaves the
    master as it was, and merging a batch again returns its actions unchanged.
    """
    spark = extracts.sparkSession
    tables = SwitchedTables(spark, home)
    progress = tables.read("progress")
    last = None if progress is None else progress.first().batch
    extracts = extracts.select(*SOURCE_COLUMNS, *LOAD_COLUMNS)
    if last is not None and last > batch and str(batch) not in tables.parts("actions"):
        raise ValueError(f"the stored master already holds batches up to {last}; batch {batch} can't be merged alone")
    if last is None or last < batch:
        upsert_stored(tables, extracts.where((F.col("batch_id") < batch) & (F.col("batch_id") > F.lit(last) if last is not None else F.lit(True))))
        actions = upsert_stored(tables, extracts.where(F.col("batch_id") == batch))
        if actions is not None:
            tables.write("actions", actions.withColumn("part", F.lit(batch)), [str(batch)])
        tables.write("progress", spark.createDataFrame([(batch, "all")], "batch int, part string"), ["all"])
        tables.switch()
    actions = tables.read("actions", [str(batch)])
    return spark.createDataFrame([], "ID long, action string") if actions is None else actions.select("ID", "action")


def customer_master_upsert(spark: SparkSession, root: str, batch: int = DEFAULT_UPSERT_BATCH) -> DataFrame:
    """Merge one extract batch into the stored customer master, per ID inserted, updated or unchanged."""
    home = shared_path(spark, "tables", "customer_master", source_key(root.rstrip("/")))
    return upsert_batch(read_table(spark, root, "customer_extracts"), home, batch)


# --------------------------------------------------------------- customer base


def load_customer_base(extracts: DataFrame, lines: DataFrame, home: str) -> DataFrame:
    """Load table extracts and CSV lines into one curated customer table at ``home``.

    Every ID has one current record: its latest table extract (``feed`` table), else the last
    line of the last CSV file that has it (``feed`` csv).  Only current records are curated, so an
    incomplete one is dropped and nothing older takes its place.  Customers and rejected
    lines are switched to the new load in one step at the end; a load that fails, also
    because a file's lines don't add up, leaves the previous tables in place.
    """
    rows, rejects = load_lines(lines)
    tables = SwitchedTables(extracts.sparkSession, home)
    both = extracts.select(*SOURCE_COLUMNS, *LOAD_COLUMNS, F.lit("table").alias("feed")).unionByName(
        rows.withColumn("feed", F.lit("csv")), allowMissingColumns=True
    )
    # "table" sorts after "csv", so a table extract wins whatever the age of the CSV row.
    current = latest_per_key(both, "ID", ["feed", *VERSION_ORDER, "line_no"])
    curated = curate_customers(type_customers(current, ["feed"]), ["feed"])
    for name, table in (("customers", curated), ("rejects", rejects)):
        tables.write(name, table.withColumn("part", F.lit("all")), ["all"])
    tables.switch()
    stored = tables.read("customers")
    return curated.limit(0) if stored is None else stored.select(*curated.columns)


def customer_base_load(spark: SparkSession, root: str) -> DataFrame:
    """Load both customer feeds into the curated customer base and return it."""
    home = shared_path(spark, "tables", "customer_base", source_key(root.rstrip("/")))
    return load_customer_base(read_table(spark, root, "customer_extracts"), read_table(spark, root, "extract_lines"), home)


# ------------------------------------------------------------- version history


def change_history(extracts: DataFrame) -> DataFrame:
    """One row per distinct consecutive version of every customer, with the
    period in which it was current."""
    return version_history(
        extracts.select(*SOURCE_COLUMNS, *LOAD_COLUMNS), "ID", VERSION_ORDER, SOURCE_COLUMNS, "extracted_at"
    )


def customer_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Build the version history, write it and return it read back."""
    history = change_history(read_table(spark, root, "customer_extracts"))
    return run_table(history, "customer_history")


# --------------------------------------------------------- linked identities


def identity_links(extracts: DataFrame) -> DataFrame:
    """Distinct (identity, ID) pairs for rows whose identity is complete."""
    complete = F.lit(True)
    for c in IDENTITY_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    complete = complete & ~F.isnan("Income") & F.col("ID").isNotNull()
    return (
        extracts.where(complete)
        .select(F.struct(*IDENTITY_COLUMNS).alias("identity"), "ID")
        .distinct()
    )


def twin_groups(extracts: DataFrame) -> DataFrame:
    """IDs that share an identity with another ID, directly or through a chain.

    One row per ID in a group of two or more: the group's smallest ID and size.
    """
    links = identity_links(extracts)
    labels = connected_components(links, "identity", "ID")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("ids"))
    return (
        labels.join(sizes.where(F.col("ids") > 1), "component")
        .select("ID", F.col("component").alias("group_id"), "ids")
    )


def twin_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    return twin_groups(read_table(spark, root, "customer_extracts"))
