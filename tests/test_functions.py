"""Boundary tests for the column functions and the customer pipeline rules."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from retailscope.functions import columns as C
from retailscope.functions.constants import AGE_BANDS, INCOME_BAND_DEFAULT, INCOME_BANDS
from retailscope.operators.columns import collapse_categories, drop_columns, recode_values, rename_columns
from retailscope.operators.filters import drop_incomplete


def one_column(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_year_text(spark):
    values = ["1957", " 1957", "1957.0", "1957.", "1957.00", "\t1957 ", "19x7", "", "n/a", None, "1957.5", "-1957"]
    got = [r[0] for r in one_column(spark, values, "string").select(C.parse_year_text("v")).collect()]
    assert got == [1957, 1957, 1957, 1957, 1957, 1957, None, None, None, None, None, None]


def test_day_first_dates(spark):
    values = [
        "04-09-2012", "4-9-2012", "04/09/2012", "2012-09-04", " 4-9-2012 ", "31-02-2013", "2013-02-30",
        "12-31-2013", "2013/09/04", "", None, "4-9-12", "29-02-2012",
    ]
    got = [r[0] for r in one_column(spark, values, "string").select(C.parse_day_first_date("v")).collect()]
    d = dt.date
    assert got == [
        d(2012, 9, 4), d(2012, 9, 4), d(2012, 9, 4), d(2012, 9, 4), d(2012, 9, 4), None, None,
        None, None, None, None, None, d(2012, 2, 29),
    ]


def test_age_band_edges(spark):
    years = [1890, 1891, 1920, 1921, 1940, 1941, 1960, 1961, 1980, 1981, 1996, 1997, None]
    got = [r[0] for r in one_column(spark, years, "int").select(C.band("v", AGE_BANDS)).collect()]
    assert got == [
        None, "Mais de 100 anos", "Mais de 100 anos", "Entre 80 e 100 anos", "Entre 80 e 100 anos",
        "Entre 60 e 80 anos", "Entre 60 e 80 anos", "Entre 40 e 60 anos", "Entre 40 e 60 anos",
        "Entre 20 e 40 anos", "Entre 20 e 40 anos", None, None,
    ]


def test_income_band_edges_keep_the_low_income_label(spark):
    incomes = [0.0, 1000.0, 1000.5, 19999.99, 20000.0, 39999.0, 40000.0, 60000.0, 80000.0, 99999.9, 100000.0, -5.0]
    got = [r[0] for r in one_column(spark, incomes, "double").select(
        C.band("v", INCOME_BANDS, INCOME_BAND_DEFAULT)).collect()]
    assert got == [
        "Acima de 100000", "Acima de 100000", "1000----|20000", "1000----|20000", "20000---|40000",
        "20000---|40000", "40000---|60000", "60000---|80000", "80000--|100000", "80000--|100000",
        "Acima de 100000", "Acima de 100000",
    ]


def test_quarter_labels(spark):
    d = dt.date
    dates = [d(2012, 1, 1), d(2012, 3, 31), d(2013, 4, 1), d(2014, 12, 31), d(2011, 12, 31), d(2015, 1, 1), None]
    got = [r[0] for r in one_column(spark, dates, "date").select(C.quarter_label("v")).collect()]
    assert got == ["1º trimestre 2012", "1º trimestre 2012", "2º trimestre 2013", "4º trimestre 2014", None, None, None]
    assert "º" in got[0]


def test_utc_parts_ignore_session_time_zone(spark):
    ts = dt.datetime(2014, 6, 30, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        r = df.select(C.utc_day("t"), C.utc_month("t"), C.utc_hour_start("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r[0] == dt.date(2014, 6, 30)
    assert r[1] == dt.date(2014, 6, 1)


def test_row_sum_is_null_when_any_term_is_null(spark):
    df = spark.createDataFrame([(1, 2, 3), (1, None, 3), (2**31 - 1, 2**31 - 1, 0)], "a int, b int, c int")
    assert [r[0] for r in df.select(C.row_sum(["a", "b", "c"])).collect()] == [6, None, 2**32 - 2]


def test_recoding_is_exact_and_does_not_chain(spark):
    df = one_column(spark, ["Graduation", "graduation", "Graduation ", None, "Master"], "string")
    out = recode_values(df, "v", {"Graduation": "Master", "Master": "Mestrado"})
    assert [r[0] for r in out.collect()] == ["Master", "graduation", "Graduation ", None, "Mestrado"]


def test_collapse_turns_null_and_rare_values_into_other(spark):
    df = one_column(spark, ["Casado", "YOLO", None, "casado"], "string")
    out = collapse_categories(df, "v", ["Casado"], "Outros")
    assert [r[0] for r in out.collect()] == ["Casado", "Outros", "Outros", "Outros"]


def test_drop_incomplete_drops_null_and_nan(spark):
    df = spark.createDataFrame([(1, 1.0), (2, float("nan")), (3, None), (None, 2.0)], "a int, b double")
    assert [r.a for r in drop_incomplete(df).collect()] == [1]


def test_column_edits_refuse_unknown_names(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    with pytest.raises(ValueError):
        drop_columns(df, ["c"])
    with pytest.raises(ValueError):
        rename_columns(df, {"c": "d"})
    swapped = rename_columns(df, {"a": "b", "b": "a"})
    assert swapped.columns == ["b", "a"] and swapped.first() == (1, 2)


def test_nan_to_null(spark):
    df = one_column(spark, [1.5, float("nan"), None], "double")
    got = [r[0] for r in df.select(C.nan_to_null("v")).collect()]
    assert got[0] == 1.5 and got[1] is None and got[2] is None
    assert not any(isinstance(x, float) and math.isnan(x) for x in got)
