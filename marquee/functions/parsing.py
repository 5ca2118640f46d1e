"""Column expressions that type the raw text of the film exports.

All of them are built-in Spark expressions, so they run inside whole-stage code generation
and never fail a job: a malformed value becomes NULL (``try_cast``), and only the analyses
that need the value drop the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_TYPE = "decimal(3,1)"
MONEY_TYPE = "decimal(18,2)"

# Constants of the film analyses: the US marker, the first recent year, the cast separator.
US_MARKER = "USA"
MIN_RECENT_YEAR = 2000
CAST_SEPARATOR = ", "


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_year(c: str | Column = "year_raw") -> Column:
    """Release year: the trimmed text when it is exactly four digits, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike("^[0-9]{4}$"), t.cast("int"))


def parse_decimal(c: str | Column, dtype: str = SCORE_TYPE) -> Column:
    """The trimmed text read as a decimal, NULL when it does not parse."""
    return F.trim(_col(c)).try_cast(dtype)


def parse_rating(c: str | Column = "rating") -> Column:
    """A score or rating on the 1-10 scale with one decimal."""
    return parse_decimal(c, SCORE_TYPE)


def on_rating_scale(c: str | Column = "rating") -> Column:
    """True if the trimmed text reads as a decimal from 1 to 10, tested before any rounding."""
    return F.coalesce(parse_decimal(c, "decimal(38,18)").between(1, 10), F.lit(False))


def dollar_amount(c: str | Column) -> Column:
    """A money amount marked with '$': every '$' removed, trimmed, read as a decimal.

    Other currencies, thousands separators and NULL give NULL; amounts are never converted.
    """
    raw = _col(c)
    return F.when(raw.contains("$"), strip_dollar(raw))


def strip_dollar(c: str | Column) -> Column:
    """Every '$' removed, trimmed, read as a decimal (no '$' needed)."""
    return F.trim(F.replace(_col(c), F.lit("$"), F.lit(""))).try_cast(MONEY_TYPE)


def is_us(c: str | Column = "country") -> Column:
    """Case-sensitive substring test, so co-productions such as 'UK, USA' count."""
    return F.coalesce(_col(c).contains(US_MARKER), F.lit(False))


def us_filter(c: str | Column = "country") -> Column:
    """The US test as a filter condition (NULL drops the row); Parquet scans push it down."""
    return _col(c).contains(US_MARKER)


def split_cast(c: str | Column = "cast_raw") -> Column:
    """Billed names, split on comma and space and kept exactly; empty for NULL or ''."""
    raw = _col(c)
    return F.when(raw.isNull() | (raw == ""), F.array().cast("array<string>")).otherwise(
        F.split(raw, CAST_SEPARATOR, -1))


def split_list(c: str | Column, sep: str = ",") -> Column:
    """A comma list (genres, countries) as trimmed non-empty parts, case kept."""
    parts = F.transform(F.split(_col(c), sep, -1), lambda x: F.trim(x))
    return F.filter(parts, lambda x: x != "")


def is_person_id(c: str | Column = "person_id") -> Column:
    """A real person record: id longer than two characters starting with 'nm'."""
    pid = _col(c)
    return F.coalesce((F.length(pid) > 2) & pid.startswith("nm"), F.lit(False))


def decade(year: str | Column = "year") -> Column:
    y = _col(year)
    return (y - F.pmod(y, F.lit(10))).cast("int")


def exact_mean(sum_col: Column, n_col: Column) -> Column:
    """Mean as double from an exact decimal sum and a count; NULL for an empty group.

    Dividing the exact sum once gives the correctly rounded double, so equal means compare
    equal whatever the order of the rows.
    """
    return F.when(n_col > 0, sum_col.cast("double") / n_col.cast("double"))
