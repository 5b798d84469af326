"""Published copies round-trip exactly and reruns leave one copy."""

from __future__ import annotations

import datetime as dt

import pytest

from retailscope.plans import publish

from .conftest import normalise, spark_rows

ROWS = [
    (1, "Graduacao", None, "1º trimestre 2012", dt.date(2012, 3, 4), 1.5),
    (2, "", "  spaced  ", "Viúva", None, float("nan")),
    (3, 'quote " and, comma', "Outros", None, dt.date(2014, 12, 31), None),
    (4, "two\nlines", "\\N", "\\\\N", None, 2.0),
]
SCHEMA = "ID bigint, Educacao string, EstadoCivil string, PeriodoCadastro string, Data_cadastro date, RendaFamiliar double"


def _expected():
    return [(i, e, s, p, d.isoformat() if d else None, r) for i, e, s, p, d, r in ROWS]


def test_csv_round_trip_keeps_null_empty_spaces_and_accents(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    target = str(tmp_path / "csv")
    publish.publish_curated_csv(df, target)
    back = publish.publish_curated_csv(df, target)
    assert back.schema["Data_cadastro"].dataType.simpleString() == "string"
    assert normalise(spark_rows(back)) == normalise(_expected())


def test_documents_round_trip_and_store_nulls(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    raw, curated = str(tmp_path / "raw"), str(tmp_path / "curated")
    publish.publish_curated_documents(df, curated, raw)
    back = publish.publish_curated_documents(df, curated, raw)
    assert normalise(spark_rows(back)) == normalise(_expected())
    text = "".join(p.read_text(encoding="utf-8") for p in (tmp_path / "curated").glob("*.json"))
    assert '"EstadoCivil":null' in text


def test_equal_targets_are_refused(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    with pytest.raises(ValueError):
        publish.publish_curated_documents(df, str(tmp_path / "same"), str(tmp_path / "same/"))


def test_raw_round_trip_keeps_timestamps_and_nan(spark, tmp_path):
    ts = dt.datetime(2014, 7, 1, 3, 29, 58, 123456, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(1, float("nan"), ts, " 1957"), (1, float("nan"), ts, " 1957"), (2, None, None, None)],
                               "ID bigint, Income double, extracted_at timestamp, Year_Birth string")
    back = publish.publish_raw(df, str(tmp_path / "raw"))
    assert normalise(spark_rows(back)) == normalise(spark_rows(df))
