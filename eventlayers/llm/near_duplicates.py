"""Clusters near-duplicate documents using weighted MinHash LSH over word shingles.

Each text is represented as a multiset of shingles. Two texts match if their weighted Jaccard similarity
meets the threshold, and a cluster is a connected component of the match graph. Signatures only generate
candidate pairs; every match is verified against the full texts.

1. Texts with identical multisets are deduplicated into one node.
2. Each band of a node's signature hashes to a bucket. Every bucket member is compared with the bucket's
   leader, which resolves a group of near duplicates in about one comparison per member.
3. Buckets with the same leader are merged into a candidate group. A group that still spans several
   clusters is split into blocks, and a task compares a pair of blocks exactly with one matrix product,
   emitting only the edges needed to merge clusters. As a result, bucket sizes need no cap, no task has
   to hold an entire large bucket, and its pairwise combinations are never materialised as rows.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    isnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from eventlayers.functions.aggregates import total
from eventlayers.llm import arrays, components, dart_minhash
from eventlayers.llm.arrays import RollingHasher, Words
from eventlayers.llm.corpus import DOC_KEY, select_keyed_texts, select_documents
from eventlayers.llm.tasks import Columns, map_partitions, map_texts, stage, workspace
from eventlayers.operators.keys import aggregate_by_key

# Short texts count as this size, which bounds the members per block and hence the similarity matrix size.
_MIN_BYTES_PER_MEMBER = 4096
_COLUMNS_PER_BATCH = 4096


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    With the defaults, the probability that a pair shares no bucket (a false negative) is 1 in 17,000
    at the threshold, and less than 1 in a million at a similarity of 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 6

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's sorted distinct shingle hashes, their counts, and the per-text offsets."""
        words = Words.of(pc.ascii_lower(texts))
        counts = np.maximum(words.counts - self.shingle_words + 1, 1)
        lengths = np.repeat(np.minimum(words.counts, self.shingle_words), counts)
        hashes = RollingHasher(words.hashes())(
            arrays.concat_ranges(words.bounds[:-1], counts), lengths
        )
        offsets = arrays.counts_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_first = np.concatenate([[True], hashes[1:] != hashes[:-1]])
        is_first[offsets[:-1]] = True
        run_starts = np.flatnonzero(is_first)
        return (
            hashes[run_starts],
            np.diff(run_starts, append=len(hashes)),
            np.searchsorted(run_starts, offsets),
        )

    def sign(self, batch: pa.RecordBatch) -> Columns:
        """Compute each text's LSH buckets and a digest of its shingle multiset."""
        shingles, counts, offsets = self.shingles(batch["text"])
        signatures = dart_minhash.compute_signatures(
            shingles, counts, offsets, self.bands * self.band_size
        )
        buckets = signatures.reshape(-1, self.band_size).sum(axis=1).view(np.int64)
        weighted = arrays.rehash(shingles, counts)
        return {name: batch[name] for name in DOC_KEY} | {
            "content": [
                xxhash.xxh3_128_digest(weighted[start:stop])
                for start, stop in pairwise(offsets.tolist())
            ],
            "buckets": arrays.to_list_array(
                buckets, np.arange(batch.num_rows + 1) * self.bands
            ),
        }

    def confirm(self, pairs: pa.RecordBatch) -> Columns:
        """Return the candidate pairs whose exact similarity meets the threshold."""
        (left, left_counts, left_offsets), (right, right_counts, right_offsets) = (
            self.shingles(pairs[side]) for side in ("text_a", "text_b")
        )
        overlap = np.empty(pairs.num_rows, np.int64)
        for i in range(pairs.num_rows):
            left_slice, (start, stop) = (
                slice(*left_offsets[i : i + 2]),
                right_offsets[i : i + 2],
            )
            right_idx = start + np.searchsorted(
                right[start : stop - 1], left[left_slice]
            )
            overlap[i] = np.minimum(
                left_counts[left_slice], right_counts[right_idx]
            ) @ (left[left_slice] == right[right_idx])
        sizes = np.add.reduceat(left_counts, left_offsets[:-1]) + np.add.reduceat(
            right_counts, right_offsets[:-1]
        )
        is_match = pa.array(overlap / (sizes - overlap) >= self.threshold)
        return {side: pairs[side].filter(is_match) for side in "ab"}

    def links_among(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean adjacency matrix of the `texts` whose exact similarity meets the threshold."""
        shingles, counts, offsets = self.shingles(texts)
        sizes = np.add.reduceat(counts, offsets[:-1])
        # Number each occurrence of a shingle to turn multisets into sets, so intersection sizes are dot products.
        elements = arrays.rehash(
            np.repeat(shingles, counts), arrays.concat_ranges(0, counts)
        )
        order = np.argsort(elements)
        doc_freq = np.unique(elements[order], return_counts=True)[1]
        rows = arrays.segment_ids(sizes)[order][np.repeat(doc_freq > 1, doc_freq)]
        doc_freq = doc_freq[doc_freq > 1]
        overlap = np.zeros((len(texts), len(texts)))
        row_offsets = arrays.counts_to_offsets(doc_freq)
        for start in range(0, len(doc_freq), _COLUMNS_PER_BATCH):
            columns = arrays.segment_ids(doc_freq[start : start + _COLUMNS_PER_BATCH])
            incidence = np.zeros((len(texts), columns[-1] + 1), np.float32)
            incidence[rows[row_offsets[start] :][: len(columns)], columns] = 1
            overlap += incidence @ incidence.T
        return overlap / (sizes[:, None] + sizes - overlap) >= self.threshold

    def join_classes(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        """Within each block pair, emit an edge from each cluster root to the smallest root connected to it."""
        for batch in batches:
            edges = []
            for members in (block_pair.values for block_pair in batch["members"]):
                roots = min_roots = members.field("root").to_numpy()
                adjacency = self.links_among(members.field("text")) | (
                    roots[:, None] == roots
                )
                while (
                    (
                        propagated := np.where(adjacency, min_roots, roots.max()).min(
                            axis=1
                        )
                    )
                    < min_roots
                ).any():
                    min_roots = propagated
                edges.append(np.column_stack([roots, min_roots])[min_roots < roots])
            yield dict(zip("ab", np.unique(np.concatenate(edges), axis=0).T))


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_bytes: int = 1 << 20
) -> DataFrame:
    """Return each row's `class_id` (the smallest `doc_id` in its cluster), `class_size`, `kept` and `text_key`.

    Words are compared after ASCII lowercasing, and texts are never truncated. A text shorter than a
    shingle is treated as a single shingle, so null, empty and blank texts form one cluster. Duplicate rows
    are all counted, and exactly one row per cluster is `kept`. Null ids sort last. Empty input returns an
    empty result. `block_bytes` bounds task size for large candidate groups and does not affect the result.
    """
    texts = select_keyed_texts(docs)
    schema = "doc_id long, text_key long, content binary, buckets array<long>"
    with workspace(docs.sparkSession) as keep_result:
        signatures = stage(
            map_texts(texts, similarity.sign, schema).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        nodes = _deduplicate_contents(signatures)
        candidates = _build_candidate_groups(nodes)
        candidate_nodes = candidates.select(
            explode(array("leader", "node")).alias("node")
        ).distinct()
        node_texts = _get_node_texts(nodes.join(candidate_nodes, "node"), texts)

        roots = components.find_connected_components(
            _verify_pairs(candidates.toDF("a", "b"), node_texts, similarity)
        )
        block_pairs = _build_block_pairs(candidates, roots, node_texts, block_bytes)
        roots = components.find_connected_components(
            map_partitions(
                block_pairs, similarity.join_classes, "a long, b long"
            ).union(roots)
        )
        return keep_result(
            _assign_classes(
                signatures.join(
                    _with_root(nodes.select("node", "content"), roots), "content"
                )
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as `kept`, with all their columns."""
    return select_documents(docs, find_near_duplicates(docs, similarity), col("kept"))


def _deduplicate_contents(signatures: DataFrame) -> DataFrame:
    """Return one node per shingle multiset. Nodes with more duplicates get higher priority as likely originals."""
    contents = signatures.groupBy("content", "buckets").agg(
        min_by("doc_id", "row").alias("doc_id"),
        min_by("text_key", "row").alias("text_key"),
        (count("*") + xxhash64("content") / 2.0**65).alias("priority"),
    )
    return stage(contents.withColumn("node", monotonically_increasing_id()))


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Pair each bucket's `leader` (its highest-priority node) with every other `node` in the bucket."""
    entries = nodes.select("node", "priority", explode("buckets").alias("bucket"))
    buckets = aggregate_by_key(
        entries,
        ["bucket"],
        count("*").alias("size"),
        max_by("node", "priority").alias("leader"),
    )
    members = entries.join(buckets.filter(col("size") > 1), "bucket").filter(
        col("node") != col("leader")
    )
    return stage(members.select("leader", "node").distinct())


def _get_node_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    node_keys = nodes.select("node", *DOC_KEY).toDF("node", "wanted_id", "text_key")
    matched = texts.join(node_keys, "text_key").filter(
        col("doc_id").eqNullSafe(col("wanted_id"))
    )
    return stage(
        matched.select(
            "node", "text", octet_length("text").alias("bytes")
        ).dropDuplicates(["node"])
    )


def _verify_pairs(
    pairs: DataFrame, node_texts: DataFrame, similarity: Similarity
) -> DataFrame:
    for side in "ab":
        pairs = pairs.join(
            node_texts.select(
                col("node").alias(side), col("text").alias(f"text_{side}")
            ),
            side,
        )
    return map_texts(
        pairs, similarity.confirm, "a long, b long", texts=("text_a", "text_b")
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _build_block_pairs(
    candidates: DataFrame, roots: DataFrame, node_texts: DataFrame, block_bytes: int
) -> DataFrame:
    """Return the `members` of each block pair that could contain a match between two clusters.

    The leader's cluster gets separate blocks with negative ids, which need not be compared with each
    other. This keeps the cost linear for a very large group of near duplicates with a few outliers.
    """
    members = _with_root(candidates, roots).join(
        roots.toDF("leader", "leading"), "leader", "left"
    )
    members = members.withColumn("stray", col("root") != coalesce("leading", "leader"))
    members = stage(members.join(node_texts.drop("text"), "node"))
    is_outlier = col("stray")
    block_fraction = greatest("bytes", lit(_MIN_BYTES_PER_MEMBER)) / block_bytes
    block_counts = aggregate_by_key(
        members,
        ["leader"],
        ceil(total(block_fraction, is_outlier)).alias("stray_blocks"),
        ceil(total(block_fraction, ~is_outlier)).alias("leading_blocks"),
        (F.min("root") < F.max("root")).alias("is_mixed"),
    )
    node_hash = xxhash64("node")
    block_id = when(is_outlier, pmod(node_hash, "stray_blocks")).otherwise(
        -1 - pmod(node_hash, "leading_blocks")
    )
    blocks = stage(
        members.join(block_counts.filter("is_mixed"), "leader")
        .join(node_texts, "node")
        .groupBy("leader", "stray_blocks", block_id.alias("block"))
        .agg(collect_list(struct("root", "text")).alias("members"))
    )
    partner_id = explode(sequence(greatest("block", lit(0)), col("stray_blocks") - 1))
    partners = blocks.select(
        "leader", col("block").alias("partner"), col("members").alias("others")
    )
    combined = when(col("block") == col("partner"), col("members")).otherwise(
        concat("members", "others")
    )
    return (
        blocks.withColumn("partner", partner_id)
        .join(partners, ["leader", "partner"])
        .select(combined.alias("members"))
    )


def _assign_classes(df: DataFrame) -> DataFrame:
    df = stage(df.select(*DOC_KEY, "row", "root"))
    first_row = F.min(struct(isnull("doc_id"), *DOC_KEY, "row")).alias("first")
    return df.join(
        aggregate_by_key(df, ["root"], first_row, count("*").alias("class_size")),
        "root",
    ).select(
        "doc_id",
        col("first.doc_id").alias("class_id"),
        "class_size",
        (col("row") == col("first.row")).alias("kept"),
        "text_key",
    )
