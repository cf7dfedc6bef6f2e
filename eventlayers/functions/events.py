"""Predicates, sort keys and derived columns for change records and events. String comparisons are exact."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    regexp_extract,
    substring_index,
    when,
)

# CDC operation codes.
INSERT, UPDATE, DELETE = "I", "U", "D"

# Event types used in feature aggregations.
CLICK = "click"
PURCHASE = "purchase"
ADD_TO_CART = "add_to_cart"


def is_click() -> Column:
    return col("event_type") == CLICK


def is_purchase() -> Column:
    return col("event_type") == PURCHASE


def is_valid() -> Column:
    """Check that `user_id` and `event_type` are non-null, as required by Silver."""
    return col("user_id").isNotNull() & col("event_type").isNotNull()


def is_live(op_column: str = "op") -> Column:
    """Check that a version's operation is neither null nor a delete."""
    return col(op_column).isNotNull() & (col(op_column) != DELETE)


def op_rank(op_column: str = "op") -> Column:
    """Rank operations to break timestamp ties: delete > update > insert > any other op > null."""
    op = col(op_column)
    rank = when(op == DELETE, 4).when(op == UPDATE, 3).when(op == INSERT, 2)
    return rank.otherwise(op.isNotNull().cast("int")).alias("op_rank")


def version_order(prefix: str = "") -> list[Column | str]:
    """Return sort keys that order an event's versions from oldest to newest. Only duplicates tie.

    Pass a `prefix` such as 'stored.' to read the fields from a struct column.
    """
    return [
        f"{prefix}updated_at",
        op_rank(f"{prefix}op"),
        f"{prefix}feature_hash",
        f"{prefix}ingestion_ts",
    ]


def event_order() -> list[Column | str]:
    """Return sort keys that order a user's events from oldest to newest. Only duplicates tie."""
    return ["event_timestamp", "pk", "feature_hash", "ingestion_ts"]


def page_path() -> Column:
    """Strip the query string and fragment from `page`."""
    return substring_index(substring_index("page", "?", 1), "#", 1)


def campaign() -> Column:
    """Extract the first `ref` parameter from `page` without URL decoding; null if missing or empty."""
    return nullif(regexp_extract("page", r"[?&]ref=([^&#]*)", 1), lit(""))


def cents(amount_column: str = "amount") -> Column:
    """Convert an amount to integer cents so that sums are exact. Null and non-finite amounts become 0."""
    is_finite = F.abs(amount_column) < float("inf")
    return when(is_finite, F.round(col(amount_column) * 100).cast("long")).otherwise(0)
