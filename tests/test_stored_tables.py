"""The stored customer master and customer base: merging in steps, failing loads, reruns."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from retailscope.plans import customers, extracts
from retailscope.sources import extract_csv
from retailscope.storage import SwitchedTables, shared_path

from .conftest import data_path, normalise, spark_rows
from .test_extracts import made_up_lines


@pytest.fixture
def home(spark):
    return shared_path(spark, "tables", f"test-{uuid.uuid4().hex}")


def test_a_second_batch_starts_from_the_stored_master(spark, home):
    table = spark.read.parquet(data_path("odd") + "/customer_extracts.parquet")
    batches = [r[0] for r in table.groupBy("batch_id").count().where("count > 2").orderBy("batch_id").collect()][1:]
    for batch in (batches[3], batches[8]):
        before = SwitchedTables(spark, home).parts("master")
        master = customers.latest_snapshot(table.where(F.col("batch_id") < batch))
        rows = table.select(*master.columns).where((F.col("batch_id") == batch) & F.col("ID").isNotNull())
        want = spark_rows(extracts.merge_batch(master, rows)[0])
        got = extracts.upsert_batch(table, home, batch)
        assert normalise(spark_rows(got)) == normalise(want) and got.count() > 0
        stored = SwitchedTables(spark, home)
        held = stored.read("master").select(*master.columns)
        assert normalise(spark_rows(held)) == normalise(spark_rows(customers.latest_snapshot(table.where(F.col("batch_id") <= batch))))
    # Merging it again changes nothing, and an older batch is refused.
    assert normalise(spark_rows(extracts.upsert_batch(table, home, batch))) == normalise(want)
    assert SwitchedTables(spark, home).parts("master") == stored.parts("master") != before
    with pytest.raises(ValueError, match="already holds"):
        extracts.upsert_batch(table, home, batches[5])
    # One more customer: only its bucket is written anew.
    one = table.where("ID IS NOT NULL").limit(1).withColumn("batch_id", F.lit(10_000)).withColumn("extracted_at", F.expr("timestamp'2030-01-01'"))
    extracts.upsert_batch(one, home, 10_000)
    after = SwitchedTables(spark, home).parts("master")
    assert sum(after[k] != v for k, v in stored.parts("master").items()) == 1 and len(after) == len(stored.parts("master"))


def test_a_failing_load_keeps_the_customer_base(spark, home, monkeypatch):
    table = spark.read.parquet(data_path("sf0.001") + "/customer_extracts.parquet")
    lines = spark.createDataFrame(made_up_lines(), "source_file string, line_no int, line string")
    first = normalise(spark_rows(extracts.load_customer_base(table, lines, home)))
    rejects = SwitchedTables(spark, home).read("rejects").select("source_file", "line_no", "reason", "line")
    assert normalise(spark_rows(rejects)) == normalise(spark_rows(extract_csv.rejected_lines(extract_csv.classify_lines(lines))))

    with monkeypatch.context() as patched:
        patched.setattr(extract_csv, "typed_rows", lambda classified, real=extract_csv.typed_rows: real(classified).limit(1))
        with pytest.raises(ValueError, match="stored and delivered lines differ"):
            extracts.load_customer_base(table.limit(5), lines, home)
    with monkeypatch.context() as patched:
        patched.setattr(SwitchedTables, "switch", lambda self: (_ for _ in ()).throw(OSError("stopped for the test")))
        with pytest.raises(OSError):
            extracts.load_customer_base(table.limit(5), lines, home)
    held = SwitchedTables(spark, home).read("customers")
    assert normalise(spark_rows(held.drop("part"))) == first
    # A rerun replaces the table; the rows from table extracts are the curated customers.
    again = extracts.load_customer_base(table, lines, home)
    assert normalise(spark_rows(again)) == first
    curated = customers.curate_customers(customers.type_customers(customers.latest_snapshot(table)))
    assert normalise(spark_rows(again.where("feed = 'table'").drop("feed"))) == normalise(spark_rows(curated))
    assert {r.ID for r in again.where("feed = 'csv'").collect()} == {101, 102, 201, 401, 402}
