"""Bronze, Silver and Gold layers for clickstream change data, built on PySpark and plain Parquet."""

from eventlayers.lake import Lake
from eventlayers.run import Run

__all__ = ["Lake", "Run"]
