"""CSV extract parsing and identity linking against brute-force Python answers."""

from __future__ import annotations

import csv
import io
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from retailscope.functions.constants import (
    BIGINT_SOURCE_COLUMNS,
    DECIMAL_SOURCE_COLUMNS,
    INT_SOURCE_COLUMNS,
    SOURCE_COLUMNS,
)
from retailscope.plans import extracts
from retailscope.sources import extract_csv

from .conftest import data_path

HEADER = ",".join(SOURCE_COLUMNS)


def _row(**over):
    values = {c: "1" for c in SOURCE_COLUMNS}
    values.update({"ID": "101", "Year_Birth": "1970", "Education": "Graduation", "Marital_Status": "Married",
                   "Income": "50000.0", "Dt_Customer": "04-09-2012"})
    values.update(over)
    return values


def _line(values, order=SOURCE_COLUMNS):
    out = []
    for c in order:
        v = values[c]
        out.append('"' + v.replace('"', '""') + '"' if ("," in v or '"' in v) else v)
    return ",".join(out)


def made_up_lines():
    """Delivered-file lines invented for the test, covering every line kind."""
    reordered = list(reversed(SOURCE_COLUMNS))
    files = {
        "a.csv": [
            "\ufeff" + HEADER + "\r",
            _line(_row()) + "\r",
            "",
            _line(_row(ID="102", Marital_Status="Divorced, remarried", Education='Say "hi"')),
            HEADER,
            _line(_row(ID="103", Income="")),
            _line(_row(ID="104")) + ",extra",
            _line(_row(ID="105", Kidhome="N/A")),
            _line(_row(ID="106", Income="12a")),
            _line(_row(ID="101")),
            "1,2,3",
            # A stray quote in the last field: the commas before it still split.
            _line(_row(ID="107")) + '"',
        ],
        "d.csv": [
            ",".join([*SOURCE_COLUMNS[3:], *SOURCE_COLUMNS[:3]]),
            _line(_row(ID="401"), [*SOURCE_COLUMNS[3:], *SOURCE_COLUMNS[:3]]) + ' "x',
            _line(_row(ID="402", Education="Basic"), [*SOURCE_COLUMNS[3:], *SOURCE_COLUMNS[:3]]),
        ],
        "b.csv": [
            "",
            ",".join(reordered),
            _line(_row(ID="201", Education=" PhD"), reordered),
        ],
        "c.csv": [
            HEADER.replace("Response", "Respnse"),
            _line(_row(ID="301")),
        ],
    }
    return [(f, i + 1, text) for f, lines in files.items() for i, text in enumerate(lines)]


def _valid(column, value):
    if value == "":
        return True
    try:
        if column in BIGINT_SOURCE_COLUMNS or column in INT_SOURCE_COLUMNS:
            n = int(value)
            return column in BIGINT_SOURCE_COLUMNS or -(2**31) <= n < 2**31
        if column in DECIMAL_SOURCE_COLUMNS:
            float(value)
            return value.strip() == value and value.lower() not in ("nan", "inf", "-inf", "infinity")
    except ValueError:
        return False
    return True


def brute_force(lines):
    """Classify lines with Python's csv module, file by file, in line order."""
    by_file = defaultdict(list)
    for f, n, text in lines:
        by_file[f].append((n, text))
    good, rejects = [], []
    for f, rows in by_file.items():
        header = None
        names = None
        for n, text in sorted(rows):
            t = text[1:] if n == 1 and text.startswith("\ufeff") else text
            t = t[:-1] if t.endswith("\r") else t
            if t == "":
                continue
            if header is None:
                header = t
                names = next(csv.reader(io.StringIO(header)))
                continue
            if t == header:
                continue
            fields = next(csv.reader(io.StringIO(t)))
            if any(names.count(c) != 1 for c in SOURCE_COLUMNS):
                rejects.append((f, n, "bad_header"))
            elif len(fields) != len(names):
                rejects.append((f, n, "field_count"))
            elif not all(_valid(c, fields[names.index(c)]) for c in SOURCE_COLUMNS):
                rejects.append((f, n, "bad_number"))
            else:
                value = {c: fields[names.index(c)] for c in SOURCE_COLUMNS}
                good.append((f, n, value["ID"], value["Education"], value["Marital_Status"], value["Income"]))
    return good, rejects


def test_csv_lines_classify_like_a_csv_reader(spark):
    lines = made_up_lines()
    df = spark.createDataFrame(lines, "source_file string, line_no int, line string")
    classified = extract_csv.classify_lines(df)
    rows = extract_csv.typed_rows(classified).collect()
    got_good = sorted(
        (r.source_file, r.line_no, str(r.ID), r.Education, r.Marital_Status,
         "" if r.Income is None else repr(r.Income)) for r in rows
    )
    want_good, want_rejects = brute_force(lines)
    want_good = sorted((f, n, i, e, m, "" if inc == "" else repr(float(inc))) for f, n, i, e, m, inc in want_good)
    assert got_good == want_good
    got_rejects = sorted((r.source_file, r.line_no, r.reason) for r in extract_csv.rejected_lines(classified).collect())
    assert got_rejects == sorted(want_rejects)
    recon = {r.source_file: r for r in extract_csv.reconcile_files(classified).collect()}
    assert all(r.total_lines == r.blank_lines + r.header_lines + r.good_rows + r.rejected_rows for r in recon.values())
    assert recon["a.csv"].header_lines == 2 and recon["a.csv"].blank_lines == 1
    assert recon["a.csv"].distinct_ids == 3


def test_delivered_extract_lines_match_brute_force(spark):
    table = pq.read_table(data_path("sf0.01") + "/extract_lines.parquet").to_pylist()
    lines = [(r["source_file"], r["line_no"], r["line"]) for r in table]
    want_good, want_rejects = brute_force(lines)
    got_good = extracts.extract_csv_ingest(spark, data_path("sf0.01")).select("source_file", "line_no").collect()
    assert sorted(tuple(r) for r in got_good) == sorted((f, n) for f, n, *_ in want_good)
    got_rejects = extracts.extract_line_rejects(spark, data_path("sf0.01")).select(
        "source_file", "line_no", "reason").collect()
    assert sorted(tuple(r) for r in got_rejects) == sorted(want_rejects)


def union_find_groups(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_by_identity = {}
    for r in rows:
        ident = (r["Year_Birth"], r["Education"], r["Marital_Status"], r["Income"], r["Kidhome"],
                 r["Teenhome"], r["Dt_Customer"])
        if r["ID"] is None or any(v is None for v in ident) or r["Income"] != r["Income"]:
            continue
        find(r["ID"])
        if ident in first_by_identity:
            a, b = find(first_by_identity[ident]), find(r["ID"])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_by_identity[ident] = r["ID"]
    groups = defaultdict(list)
    for x in parent:
        groups[find(x)].append(x)
    return {i: (min(g), len(g)) for g in groups.values() if len(g) > 1 for i in g}


def test_twin_groups_match_union_find(spark):
    for folder in ("sf0.01", "odd"):
        rows = pq.read_table(data_path(folder) + "/customer_extracts.parquet").to_pylist()
        want = union_find_groups(rows)
        got = {r.ID: (r.group_id, r.ids) for r in extracts.twin_identity_groups(spark, data_path(folder)).collect()}
        assert got == want


def test_delivered_csv_files_round_trip_through_the_line_parser(spark, tmp_path):
    lines = made_up_lines()
    for name in {f for f, _, _ in lines}:
        text = "\n".join(t for f, _, t in sorted(lines) if f == name) + "\n"
        (tmp_path / name).write_text(text, encoding="utf-8", newline="")
    read = extract_csv.read_delivered_lines(spark, str(tmp_path))
    got = sorted((r.source_file.rsplit("/", 1)[-1], r.line_no, r.line) for r in read.collect())
    assert got == sorted((f, n, t.removeprefix("\ufeff")) for f, n, t in lines)
    rows = extract_csv.ingest_csv_files(spark, str(tmp_path)).count()
    assert rows == len(brute_force(lines)[0])


def test_a_stray_quote_hides_only_the_commas_after_it(spark):
    # Made-up fields with quotes that nothing closes.
    cases = {'a,b,c"': ["a", "b", 'c"'], 'a,b"b,c': ["a", 'b"b,c'], 'a,"b,c': ["a", '"b,c'], '"a,""b""",,"c"': ['a,"b"', "", "c"], ",": ["", ""], "": [""]}
    df = spark.createDataFrame([(x,) for x in cases], "line string")
    assert {r.line: r.fields for r in df.select("line", extract_csv.split_fields(F.col("line")).alias("fields")).collect()} == cases
    long = "x," * 20_000 + '"' + "y," * 20_000 + '",' + '"",' * 20_000
    assert spark.createDataFrame([(long,)], "line string").select(F.size(extract_csv.split_fields(F.col("line")))).first()[0] == 40_002


def test_one_large_file_is_read_by_many_tasks(spark, tmp_path):
    rows = [_line(_row(ID=str(i), Education="é" * (i % 50))) + "\r" * (i % 2) for i in range(1, 4001)]
    for name, header in (("a.csv", SOURCE_COLUMNS), ("b.csv", SOURCE_COLUMNS[::-1])):
        body = rows if name == "a.csv" else [",".join(reversed(x.rstrip("\r").split(","))) for x in rows[:900]]
        (tmp_path / name).write_text("\n".join(["", ",".join(header), *body]), encoding="utf-8", newline="")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        lines = extract_csv.read_delivered_lines(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    found = extract_csv.typed_rows(extract_csv.classify_lines(lines)).select("source_file", "line_no", "ID", "Kidhome").collect()
    assert sorted((r[0][-5:], *r[1:]) for r in found) == [(f, i + 2, i, 1) for f, n in (("a.csv", 4000), ("b.csv", 900)) for i in range(1, n + 1)]


def test_apply_schema_binds_by_name(spark):
    from retailscope.operators.columns import apply_schema

    df = spark.createDataFrame([("7", "x", "1.5")], "b string, a string, c string")
    out = apply_schema(df, {"a": ("name", "string"), "b": ("id", "bigint"), "c": ("value", "double")})
    assert out.columns == ["name", "id", "value"] and tuple(out.first()) == ("x", 7, 1.5)


def test_load_fails_when_stored_rows_are_missing(spark):
    lines = spark.createDataFrame([("a.csv", 1), ("a.csv", 2), ("a.csv", 3)], "source_file string, line_no int")
    header, rows, none = lines.where("line_no = 1"), lines.where("line_no > 1"), lines.limit(0)
    extract_csv.check_stored(header, rows, none, lines)
    with pytest.raises(ValueError, match="a.csv by -1"):
        extract_csv.check_stored(header, rows.where("line_no = 2"), none, lines)


def test_one_carriage_return_is_removed(spark):
    df = spark.createDataFrame([("a\r\r", 2)], "line string, line_no int")
    assert df.select(extract_csv.clean_line(F.col("line"), F.col("line_no"))).first()[0] == "a\r"
