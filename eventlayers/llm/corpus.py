"""Document keys and selection helpers that let operators reference documents without their full text.

`doc_id` may be null or duplicated, so documents use a composite key of ID and text hash.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

DOC_KEY = ["doc_id", "text_key"]

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_COPIES_PER_CHUNK = 1 << 16


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def _key_columns() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_key"),
    ]


def select_keyed_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select the document key, the text and any `extra_columns`."""
    return docs.select(*_key_columns(), text_or_empty().alias("text"), *extra_columns)


def replicate_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row `count_column` times, adding a zero-based `copy` index.

    Exploding in two steps avoids building a huge array for large counts.
    """
    last_index = col(count_column) - 1
    chunks = df.filter(last_index >= 0).withColumn(
        "copy", explode(sequence(lit(0), last_index, lit(_COPIES_PER_CHUNK)))
    )
    return chunks.withColumn(
        "copy",
        explode(
            sequence("copy", least(col("copy") + _COPIES_PER_CHUNK - 1, last_index))
        ),
    )


def select_documents(
    docs: DataFrame,
    selected_keys: DataFrame,
    copies: Column,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Return full rows of `docs`, each repeated by the sum of `copies` for its key in `selected_keys`.

    Rows with the same ID, text and `also_by` columns are deduplicated first, keeping an arbitrary one.
    """

    def build_join_keys(doc_id: Column, text_key: Column) -> list[Column]:
        """Build non-null keys so that deduplication and the join share a single shuffle of the text."""
        hash_inputs = [doc_id.isNull(), text_key, *also_by, *map(isnull, also_by)]
        return [
            coalesce(doc_id, lit(0)).alias("id"),
            xxhash64(*hash_inputs).alias("rest"),
        ]

    copy_counts = selected_keys.groupBy(*build_join_keys(*map(col, DOC_KEY))).agg(
        F.sum(copies.cast("long")).alias("copies")
    )
    unique_docs = docs.select(
        *build_join_keys(*_key_columns()), struct("*").alias("row")
    ).dropDuplicates(["id", "rest"])
    return replicate_rows(
        unique_docs.join(copy_counts, ["id", "rest"]), "copies"
    ).select("row.*")
