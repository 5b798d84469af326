"""Column expressions used across the library.

Every function returns a Spark ``Column`` built from built-in functions, so the
work stays inside whole-stage code generation and never calls back into Python.
Given a column *name*, the wide helpers (parsers, bands, row sums, missing-value
tests) build one SQL expression that the JVM parses in a single call; a wide
derived table otherwise costs thousands of client round trips just to plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from .constants import QUARTER_FIRST_YEAR, QUARTER_LABEL_SUFFIX, QUARTER_LAST_YEAR, Band

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    """A SQL string literal (backslashes and quotes escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A floating column with NaN turned into NULL, so one test finds every gap."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def missing_sql(name: str, dtype: DataType | None = None) -> str:
    """SQL test for a missing value: NULL, or NaN for floating types."""
    if isinstance(dtype, (DoubleType, FloatType)):
        return f"({quote(name)} IS NULL OR isnan({quote(name)}))"
    return f"({quote(name)} IS NULL)"


def is_missing(c: str | Column, dtype: DataType | None = None) -> Column:
    """True when the value is NULL, or NaN for floating types."""
    if isinstance(c, str):
        return F.expr(missing_sql(c, dtype))
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


_WHITESPACE = r"^\s+|\s+$"


def _strip_sql(name: str) -> str:
    return f"regexp_replace({quote(name)}, {sql_string(_WHITESPACE)}, '')"


def strip(c: str | Column) -> Column:
    """Text without leading and trailing whitespace (spaces, tabs, line breaks)."""
    if isinstance(c, str):
        return F.expr(_strip_sql(c))
    return F.regexp_replace(c, _WHITESPACE, "")


def normalised_label(c: str | Column) -> Column:
    """Trimmed, lower-cased text, for channel and device labels typed by hand."""
    return F.lower(strip(c))


_YEAR_TEXT = r"^([0-9]+)(\.0*)?$"


def parse_year_text(name: str) -> Column:
    """Integer year from text such as '1957', ' 1957' or '1957.0'; NULL otherwise."""
    s = _strip_sql(name)
    p = sql_string(_YEAR_TEXT)
    return F.expr(f"CASE WHEN {s} RLIKE {p} THEN try_cast(regexp_extract({s}, {p}, 1) AS INT) END")


_DAY_FIRST = r"^([0-9]{1,2})[-/]([0-9]{1,2})[-/]([0-9]{4})$"
_ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"


def parse_day_first_date(name: str) -> Column:
    """Date from day-month-year text (1 or 2 digit day and month, '-' or '/'),
    or from yyyy-MM-dd.  Impossible dates and any other text give NULL."""
    s = _strip_sql(name)

    def ymd(pattern: str, y: int, m: int, d: int) -> str:
        p = sql_string(pattern)
        return (
            f"try_to_date(concat_ws('-', regexp_extract({s}, {p}, {y}), "
            f"lpad(regexp_extract({s}, {p}, {m}), 2, '0'), lpad(regexp_extract({s}, {p}, {d}), 2, '0')), "
            "'yyyy-MM-dd')"
        )

    return F.expr(
        f"CASE WHEN {s} RLIKE {sql_string(_DAY_FIRST)} THEN {ymd(_DAY_FIRST, 3, 2, 1)} "
        f"WHEN {s} RLIKE {sql_string(_ISO_DATE)} THEN {ymd(_ISO_DATE, 1, 2, 3)} END"
    )


def row_sum(columns: Iterable[str | Column]) -> Column:
    """Sum across columns as bigint; NULL in any column gives NULL."""
    columns = list(columns)
    if all(isinstance(c, str) for c in columns):
        return F.expr(" + ".join(f"CAST({quote(c)} AS BIGINT)" for c in columns))
    terms = [col(c).cast("long") for c in columns]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def _band_sql(ref: str, b: Band) -> str:
    parts = []
    if b.low is not None:
        parts.append(f"{ref} {'>=' if b.low_inclusive else '>'} {b.low!r}")
    if b.high is not None:
        parts.append(f"{ref} {'<=' if b.high_inclusive else '<'} {b.high!r}")
    return " AND ".join(parts) or "TRUE"


def band(name: str, bands: Sequence[Band], default: str | None = None) -> Column:
    """Label of the first band holding the value; ``default`` for anything else."""
    ref = quote(name)
    arms = " ".join(f"WHEN {_band_sql(ref, b)} THEN {sql_string(b.label)}" for b in bands)
    tail = f" ELSE {sql_string(default)}" if default is not None else ""
    return F.expr(f"CASE {arms}{tail} END")


def quarter_label(name: str, first_year: int = QUARTER_FIRST_YEAR, last_year: int = QUARTER_LAST_YEAR) -> Column:
    """'<q>º trimestre <yyyy>' for dates in the year range, NULL otherwise."""
    d = quote(name)
    return F.expr(
        f"CASE WHEN year({d}) BETWEEN {int(first_year)} AND {int(last_year)} "
        f"THEN concat(CAST(quarter({d}) AS STRING), {sql_string(QUARTER_LABEL_SUFFIX)}, CAST(year({d}) AS STRING)) END"
    )


def _floor_to(micros: Column, unit: int) -> Column:
    return micros - F.pmod(micros, F.lit(unit))


def utc_day(ts: str | Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(col(ts))
    return F.date_from_unix_date((_floor_to(micros, MICROS_PER_DAY) / MICROS_PER_DAY).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")


def utc_hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(_floor_to(F.unix_micros(col(ts)), MICROS_PER_HOUR))


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Hours from one timestamp to another, as a double with microsecond precision."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(float(MICROS_PER_HOUR))


def null_safe_equal_all(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when every pair is equal, NULL equal to NULL and NaN equal to NaN."""
    cond = F.lit(True)
    for a, b in zip(left, right):
        cond = cond & a.eqNullSafe(b)
    return cond
