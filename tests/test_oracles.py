"""Every query with reference SQL must return the same rows as DuckDB at sf0.01."""

from __future__ import annotations

import pytest

from retailscope.plans import reference_sql
from retailscope.plans import activity, campaigns, customers, extracts, marketing, offers, publish, reports, shop
from retailscope.streaming import clicks, contacts, purchases, visits
from retailscope.streaming import extracts as extract_stream

from .conftest import data_path, duck, duck_rows, normalise, spark_rows

MODULES = [
    customers, reports, marketing, campaigns, activity, extracts, publish,
    purchases, visits, contacts, extract_stream, shop, clicks, offers,
]
ORDERED = {
    "education_frequency", "marital_status_frequency", "birth_year_frequency", "age_band_frequency",
    "income_band_frequency", "enrolment_date_frequency", "enrolment_quarter_frequency",
    "campaigns_accepted_values", "campaigns_by_segment", "dependents_by_cohort",
    "missing_income_preview", "heavy_web_buyers",
}


def query_function(name):
    for m in MODULES:
        f = getattr(m, name, None)
        if f is not None:
            return f
    raise LookupError(name)


_CONNECTIONS = {}


def con_for(folder):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck(data_path(folder))
    return _CONNECTIONS[folder]


# sf0.01 is a regular sample; odd is a small copy with NULLs, repeated rows and
# repeated keys in every table.
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.ORACLES))
def test_query_matches_reference_sql(spark, name, folder):
    root = data_path(folder)
    df = query_function(name)(spark, root)
    got = spark_rows(df)
    want = duck_rows(con_for(folder), reference_sql.ORACLES[name])
    ordered = name in ORDERED
    assert len(got) == len(want)
    assert normalise(got, ordered) == normalise(want, ordered)
