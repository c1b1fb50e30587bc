"""Scalar column expressions.

All of them are built-in Catalyst expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeweek.schemas import OPEN_TS


def lit_ts(ts: dt.datetime) -> Column:
    """A wall-clock timestamp literal without zone (``timestamp_ntz``).

    It goes through text, as a datetime literal would shift with the time zone
    of the machine that builds the plan.
    """
    return F.lit(ts.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz") if isinstance(ts, dt.datetime) else F.lit(ts)


def lit_date(d: dt.date) -> Column:
    return F.lit(d).cast("date")


def date_to_text(c: Column | str) -> Column:
    """The business date as ``yyyyMMdd`` text (``MM`` is the month, ``dd`` the day)."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyyMMdd")


def date_key(c: Column | str) -> Column:
    """Integer surrogate key of a date: 2016-01-08 gives 20160108."""
    return date_to_text(c).cast("int")


def cast_date(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("date")


def composite_key(cols: Sequence[str], sep: str = "-") -> Column:
    """Concatenate key parts with ``sep``; NULL when any part is NULL."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.col(c).cast("string"))
    return F.concat(*parts)


def coalesce_open_end(c: Column | str) -> Column:
    """Replace a NULL upper validity bound by the open-end sentinel timestamp."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, lit_ts(OPEN_TS))


def null_safe_same(left: Column, right: Column) -> Column:
    """True when both are NULL or both hold the same value."""
    return left.eqNullSafe(right)


def any_changed(old: str, new: str, cols: Sequence[str]) -> Column:
    """OR of IS DISTINCT FROM over ``cols`` between two aliased sides.

    NULL to a value and a value to NULL are changes; NULL to NULL is not.
    """
    return reduce(or_, [~F.col(f"{old}.{c}").eqNullSafe(F.col(f"{new}.{c}")) for c in cols])


def all_same(old: str, new: str, cols: Sequence[str]) -> Column:
    return reduce(and_, [F.col(f"{old}.{c}").eqNullSafe(F.col(f"{new}.{c}")) for c in cols])


def changed_count(old: str, new: str, cols: Sequence[str]) -> Column:
    """Number of columns among ``cols`` whose values differ NULL-safe."""
    return reduce(
        lambda a, b: a + b,
        [F.when(F.col(f"{old}.{c}").eqNullSafe(F.col(f"{new}.{c}")), 0).otherwise(1) for c in cols],
    ).cast("int")


def add_amount(c: Column | str, n, type_name: str) -> Column:
    """Integer or decimal addition kept in the column's own type."""
    col = F.col(c) if isinstance(c, str) else c
    return (col + F.lit(n)).cast(type_name)


def run_stamp(run_ts: dt.datetime) -> Column:
    """The fixed clock of a build, used for every audit stamp of the run."""
    return lit_ts(run_ts)


def run_date(run_ts: dt.datetime) -> Column:
    """The date of a build's clock, used for version bounds."""
    return lit_date(run_ts.date())


def run_bucket(loaded_at: str, run_stamps: Sequence[dt.datetime]) -> Column:
    """1-based index of the first build whose clock is at or after the column ``loaded_at``.

    NULL when the row was loaded after the last build.  ``run_stamps`` must be
    sorted ascending.  The expression is a binary search, so a row takes a few
    comparisons however many builds there were.
    """

    def search(lo: int, hi: int) -> str:
        if lo == hi:
            return str(lo + 1) if lo < len(run_stamps) else "null"
        mid = (lo + hi) // 2
        at = run_stamps[mid].replace(tzinfo=None).isoformat(" ")
        return f"if({loaded_at} <= timestamp_ntz'{at}', {search(lo, mid)}, {search(mid + 1, hi)})"

    known = F.expr(f"if({loaded_at} is null, null, {search(0, len(run_stamps))})") if run_stamps else F.lit(None)
    return known.cast("int")
