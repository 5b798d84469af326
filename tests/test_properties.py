"""Property tests: parsing rules agree with a plain Python statement of them."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from retailscope.functions import columns as C


def python_date(text):
    if text is None:
        return None
    s = text.strip()
    m = re.fullmatch(r"([0-9]{1,2})[-/]([0-9]{1,2})[-/]([0-9]{4})", s)
    if m:
        d, mo, y = map(int, m.groups())
    else:
        m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", s)
        if not m:
            return None
        y, mo, d = map(int, m.groups())
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def python_year(text):
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]+)(\.0*)?", text.strip())
    if not m:
        return None
    v = int(m.group(1))
    return v if v < 2**31 else None


date_texts = st.one_of(
    st.builds(lambda d, m, y, sep, pad: f"{pad}{d}{sep}{m}{sep}{y}{pad}",
              st.integers(0, 35), st.integers(0, 14), st.integers(1000, 2999), st.sampled_from("-/"),
              st.sampled_from(["", " ", "\t"])),
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1000, 2999), st.integers(0, 13),
              st.integers(0, 32)),
    st.text(alphabet="0123456789-/ .a", max_size=12),
    st.none(),
)

year_texts = st.one_of(
    st.builds(lambda y, tail, pad: f"{pad}{y}{tail}{pad}", st.integers(0, 3000),
              st.sampled_from(["", ".0", ".00", ".", ".5", "x"]), st.sampled_from(["", " "])),
    st.text(alphabet="0123456789. x", max_size=8),
    st.none(),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(date_texts, min_size=1, max_size=60))
def test_day_first_dates_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(C.parse_day_first_date("v")).collect()]
    assert got == [python_date(t) for t in texts]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(year_texts, min_size=1, max_size=60))
def test_birth_years_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(C.parse_year_text("v")).collect()]
    assert got == [python_year(t) for t in texts]
