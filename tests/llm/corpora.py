"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = (
    "key row text_key start words size copies target taken kept keep_id count class_id score labels length ids "
    "offset piece copy part weight quality n_words n_tokens tokenizer a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, length: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(length))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, and duplicate rows and IDs."""
    return [
        (1000, None, None),
        (1001, "", "a"),
        (1002, " \t\r\n\x0b\x0c ", "a"),
        (None, generate_text(1, 70), "b"),
        (None, None, None),
        (1003, generate_text(1, 70), "b"),
        (1003, generate_text(1, 70), "b"),
        (1003, generate_text(2, 70), "b"),
        (1004, generate_text(1, 70), None),
        (-5, "Ünï cöde  İ K 漢字 \x00 😀 x <|endoftext|>  it's", "é"),
        (1005, generate_text(3, 250_000), "a"),
        (2**63 - 1, "x" * 30_000, ""),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    full_rows = [
        (
            doc_id,
            text,
            text and "en",
            source[0] if source else "web",
            None if text is None else len(text),
        )
        for doc_id, text, *source in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENT_SCHEMA).coalesce(partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: create_map(lit(name), lit(1)) for name in CONFLICTING_COLUMN_NAMES}
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of row tuples."""
    return Counter(tuple(row) for row in df.select(*columns).collect())
