"""Column expressions shared by every job: keys, change tests, run stamps."""

from storeweek.functions.expressions import (
    add_amount,
    any_changed,
    cast_date,
    changed_count,
    coalesce_open_end,
    composite_key,
    date_key,
    date_to_text,
    lit_date,
    lit_ts,
    null_safe_same,
    run_bucket,
    run_date,
    run_stamp,
)

__all__ = [
    "add_amount",
    "any_changed",
    "cast_date",
    "changed_count",
    "coalesce_open_end",
    "composite_key",
    "date_key",
    "date_to_text",
    "lit_date",
    "lit_ts",
    "null_safe_same",
    "run_bucket",
    "run_date",
    "run_stamp",
]
