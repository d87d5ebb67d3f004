"""Column expressions shared by checks, analytics and loaders.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case- and accent-insensitive comparison that keeps blanks significant.
CI_AI = "UNICODE_CI_AI"


def ci_ai(col: Column | str) -> Column:
    """Grouping key comparing text case- and accent-insensitively (José = jose)."""
    return F.collate(F.col(col) if isinstance(col, str) else col, CI_AI)


def as_text(col: Column | str) -> Column:
    """Decimal text of a key column (``record_key`` in violation rows)."""
    return (F.col(col) if isinstance(col, str) else col).cast("string")


def equals_ignore_case(col: Column | str, value: str) -> Column:
    """``col = value`` ignoring case only; blanks stay significant."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c) == F.lit(value.lower())


def in_domain(col: Column | str, allowed: Iterable[str]) -> Column:
    """True when the value is one of ``allowed`` ignoring case; null for null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c).isin([a.lower() for a in allowed])


def canonical_domain(col: Column | str, allowed: Iterable[str]) -> Column:
    """The domain spelling of a case-insensitive match, else null."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for value in allowed:
        cond = F.lower(c) == F.lit(value.lower())
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr


def completed_years(born: Column | str, on: Column | str) -> Column:
    """Completed years of age on a date; a 29 February birthday counts on 1 March.

    Negative when ``born`` is after ``on``.
    """
    b = F.col(born) if isinstance(born, str) else born
    d = F.col(on) if isinstance(on, str) else on
    years = F.year(d) - F.year(b)
    # Month-day numbers compare birthdays within a year; 29 February sorts
    # after 28 February, so in other years it is reached on 1 March.
    md_on = F.month(d) * 100 + F.dayofmonth(d)
    md_born = F.month(b) * 100 + F.dayofmonth(b)
    return (years - F.when(md_on < md_born, 1).otherwise(0)).cast("int")


def round_half_up(col: Column, scale: int, precision: int | None = None) -> Column:
    """Decimal rounding half away from zero, cast to ``decimal(precision, scale)``."""
    rounded = F.round(col, scale)
    if precision is None:
        return rounded
    return rounded.cast(f"decimal({precision},{scale})")


def money_text(col: Column) -> Column:
    """``$1,234.56`` (negative sums as ``$-1,234.56``); null stays null."""
    return F.when(col.isNull(), F.lit(None)).otherwise(
        F.concat(F.lit("$"), F.format_number(col, 2))
    )


def year_month(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM")
