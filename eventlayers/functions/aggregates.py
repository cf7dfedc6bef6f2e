"""Aggregate expressions that select one row per group.

Unlike a ranking window, they support partial aggregation before the shuffle, so each group sends
at most one row per input partition to its final task, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, min_by, struct, when

Columns = Sequence[Column | str]


def max_row_by(
    columns: Columns, by: Columns, condition: Column | None = None
) -> Column:
    """Return a struct of `columns` from the last row when ordered by `by` (ascending, nulls first).

    Only rows matching `condition` are considered. The result is null if no row matches.
    """
    sort_key = struct(*by)
    return max_by(
        struct(*columns), sort_key if condition is None else when(condition, sort_key)
    )


def min_row_by(columns: Columns, by: Columns) -> Column:
    """Return a struct of `columns` from the first row when ordered by `by` (ascending, nulls first)."""
    return min_by(struct(*columns), struct(*by))


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 instead of null if there are none."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(
        F.sum(value if condition is None else when(condition, value)), lit(0)
    )
