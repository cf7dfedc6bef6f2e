"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Totals are additive: an insert adds a document's count, a delete subtracts it, and an update does
both. Each batch reads only its own rows and the current totals, so the corpus is never recounted.
Deletes and updates must supply the previous counts, like the before-image in a change data feed.
"""

import hashlib
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from eventlayers.llm import tokenizing
from eventlayers.llm.corpus import select_keyed_texts
from eventlayers.llm.tasks import Columns, map_texts
from eventlayers.llm.tokenizing import Vocabulary
from eventlayers.sources import filesystem

GROUP = ["source", "lang", "tokenizer"]
MEASURES = ["n_documents", "n_tokens"]

_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents long, n_tokens long"
)
_COMMIT_MARKER = "_COMMITTED"


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `source`, `lang`, the `tokenizer` version and `n_tokens` for each input row.

    Null or empty texts have zero tokens, and long texts are never truncated. Duplicate rows are counted
    separately, and null ids, sources and languages are preserved. Empty input returns an empty DataFrame.
    """
    texts = select_keyed_texts(
        docs, col("source").cast("string"), col("lang").cast("string")
    ).drop("text_key")
    schema = "doc_id long, source string, lang string, n_tokens long"
    counts = map_texts(
        texts,
        partial(_count_batch_tokens, vocabulary=vocabulary),
        schema,
        limit=tokenizing.SLICE_BYTES,
    )
    return counts.select(
        "doc_id",
        "source",
        "lang",
        lit(vocabulary.version).alias("tokenizer"),
        "n_tokens",
    )


def inserted(counts: DataFrame) -> DataFrame:
    """Return positive deltas for inserted documents. Null counts are treated as zero."""
    return _to_signed_deltas(counts, 1)


def deleted(counts: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents, given the counts they were inserted with."""
    return _to_signed_deltas(counts, -1)


def revision_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas that replace the `before` counts with `after`. Source, language and tokenizer may also change."""
    return deleted(before).union(inserted(after))


@dataclass(frozen=True)
class TokenLedger:
    """Token totals stored in a directory, with one version per committed batch. Supports a single writer only.

    Each version is written to a new subdirectory and becomes visible once its commit marker exists. A
    commit that fails before then leaves the totals unchanged and is safe to retry.
    """

    spark: SparkSession
    folder: str

    def totals(self) -> DataFrame:
        """Return `n_documents` and `n_tokens` by group. Null is a valid group key, and empty groups are omitted."""
        versions = self._committed("*")
        if not versions:
            return self.spark.createDataFrame([], _TOTALS_SCHEMA).limit(0)
        return self.spark.read.schema(_TOTALS_SCHEMA).parquet(max(versions))

    def commit(self, deltas: DataFrame, batch_id: str | int) -> bool:
        """Apply `deltas` idempotently. Returns True if applied, or False if `batch_id` was already committed.

        A batch that would make a total negative subtracts counts that were never added, so the whole batch
        is rejected. The signature matches `foreachBatch`, which may deliver a batch more than once.
        """
        batch_hash = hashlib.sha256(str(batch_id).encode()).hexdigest()
        if self._committed(f"*-{batch_hash}-*"):
            return False
        version_dir = (
            f"{self.folder}/{len(self._committed('*')):012d}-{batch_hash}-{uuid4().hex}"
        )
        totals = (
            self.totals()
            .unionByName(deltas)
            .groupBy(*GROUP)
            .agg(*(F.sum(name).alias(name) for name in MEASURES))
        )
        totals.filter("n_documents != 0 OR n_tokens != 0").write.parquet(version_dir)
        staged_totals = self.spark.read.schema(_TOTALS_SCHEMA).parquet(version_dir)
        if invalid_row := staged_totals.filter(
            "n_documents <= 0 OR n_tokens < 0"
        ).first():
            raise ValueError(
                f"Batch {batch_id} does not match what was added before. It would leave {invalid_row}."
            )
        filesystem.write_text(self.spark, f"{version_dir}/{_COMMIT_MARKER}", "")
        return True

    def _committed(self, pattern: str) -> list[str]:
        markers = filesystem.glob(
            self.spark, f"{self.folder}/{pattern}/{_COMMIT_MARKER}"
        )
        return [marker.removesuffix(f"/{_COMMIT_MARKER}") for marker in markers]


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    token_delta = sign * coalesce(col("n_tokens").cast("long"), lit(0))
    return counts.select(
        *GROUP,
        lit(sign).cast("long").alias("n_documents"),
        token_delta.alias("n_tokens"),
    )


def _count_batch_tokens(batch: pa.RecordBatch, vocabulary: Vocabulary) -> Columns:
    passthrough_columns = {name: batch[name] for name in ("doc_id", "source", "lang")}
    return passthrough_columns | {
        "n_tokens": np.diff(vocabulary.encode(batch["text"])[1])
    }
