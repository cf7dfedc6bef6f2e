"""Removes passages that already appear in an earlier document, using De Bruijn graph compaction.

Every window of k words is an edge from its first k - 1 words to its last k - 1, so each document
traverses the graph, and a duplicate passage is a path shared by several documents.

1. Split documents into walks: runs of edges with the same minimizer (the minimum hash of an edge's
   shorter n-grams). Identical edges have the same minimizer, so a walk whose minimizer appears in no
   other document cannot be a duplicate. This filters out most of the corpus, at a cost of one narrow
   row per roughly sixteen words.
2. If all walks with a minimizer are identical, there are no branches and the walk stays one segment.
   The remaining walks are deduplicated, expanded into edges and checked for branches.
3. Join each repeated segment to its successor wherever neither branches. Every document that enters
   such a chain follows it to the end, so the chain is contiguous in the first document that contains
   it and can be compacted into a path there without iterating.
4. Join paths back to their source positions and verify them against the actual words, so a collision
   in the 64-bit graph hashes cannot cause a false removal.

The texts are shuffled once, into buckets; later joins shuffle only positions. Every aggregation is
either per document or pre-aggregated, so hot keys only affect joins, where adaptive query execution
splits the skewed partitions.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    first,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from eventlayers.llm import arrays
from eventlayers.llm.arrays import RollingHasher, Words
from eventlayers.llm.corpus import DOC_KEY, select_keyed_texts, replicate_rows
from eventlayers.llm.tasks import Columns, map_texts, stage, stage_bucketed, workspace
from eventlayers.operators.keys import aggregate_by_key

_POSITION_COLUMNS = [*DOC_KEY, "start"]
_POSITION_SCHEMA = "doc_id long, text_key long, start int"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, text string, removed array<struct<start long, stop long>>"


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every run of `window` consecutive words that also appears in a document with a smaller id.

    Returns one row per input row with `doc_id`, `n_words`, `n_removed`, `text` (the remaining words joined
    by single spaces) and `removed` (the removed word ranges, with zero-based `start` and exclusive `stop`).

    Windows are matched against the original input, and repeats within a single document are kept. Null
    texts have no words, and long texts are never truncated. Rows with the same id are processed
    independently and are not deduplicated against each other. Rows with a null id are excluded from
    matching. Empty input returns an empty DataFrame.
    """
    if window < 1:
        raise ValueError("A window holds at least one word.")
    distinct_texts = (
        select_keyed_texts(docs)
        .groupBy(*DOC_KEY)
        .agg(first("text").alias("text"), count("*").alias("rows"))
    )
    texts = stage_bucketed(distinct_texts, DOC_KEY)
    spans = (
        find_repeated_spans(texts, window)
        .groupBy(*DOC_KEY)
        .agg(collect_list(struct("start", "words")).alias("spans"))
    )
    with_spans = texts.join(spans, DOC_KEY, "left").withColumn(
        "spans", coalesce("spans", array())
    )
    return replicate_rows(
        map_texts(with_spans, _remove_spans, f"{_RESULT_SCHEMA}, rows long"), "rows"
    ).drop("rows", "copy")


def find_repeated_spans(texts: DataFrame, window: int = 50) -> DataFrame:
    """Return the document key, `start`, `words` and `first_doc_id` of each span found in an earlier document.

    `texts` must be the deduplicated output of `select_keyed_texts`.
    """
    texts = texts.filter(col("doc_id").isNotNull()).select(*DOC_KEY, "text")
    with workspace(texts.sparkSession) as save_result:
        walks = _find_shared_walks(texts, window)
        variants = _deduplicate_walks(walks)
        steps = _expand_walks(variants.filter("forks"), texts, window)
        paths = _compact_paths(_find_repeated_segments(variants, steps))
        return save_result(
            _verify_occurrences(
                _find_occurrences(paths, steps, variants, walks, window), texts
            )
        )


def _find_shared_walks(texts: DataFrame, window: int) -> DataFrame:
    """Return walks whose minimizer appears in multiple documents. `forks` flags minimizers with differing walks."""
    schema = f"{_POSITION_SCHEMA}, edges int, minimizer long, walk long"
    with workspace(texts.sparkSession) as save_result:
        walks = stage(map_texts(texts, partial(_extract_walks, window=window), schema))
        is_shared = F.min("doc_id") < F.max("doc_id")
        has_branches = F.min("walk") < F.max("walk")
        minimizers = aggregate_by_key(
            walks, ["minimizer"], is_shared.alias("shared"), has_branches.alias("forks")
        )
        return save_result(
            walks.join(minimizers.filter("shared").drop("shared"), "minimizer")
        )


def _deduplicate_walks(walks: DataFrame) -> DataFrame:
    """Keep the first occurrence of each distinct walk and assign it a `variant` id."""
    variants = walks.groupBy("minimizer", "walk", "edges", "forks").agg(
        F.min(struct(*_POSITION_COLUMNS)).alias("first"),
        F.max("doc_id").alias("last_doc_id"),
    )
    return stage(
        variants.select(
            "*", "first.*", monotonically_increasing_id().alias("variant")
        ).drop("first")
    )


def _with_text(positions: DataFrame, texts: DataFrame, *fields: str) -> DataFrame:
    """Collect `positions` into one `places` array per document and join it to the document's text."""
    positions_by_doc = positions.groupBy(*DOC_KEY).agg(
        collect_list(struct("start", *fields)).alias("places")
    )
    return texts.join(positions_by_doc, DOC_KEY)


def _expand_walks(variants: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Expand each walk into one row (step) per edge, with hashes of the preceding and following words."""
    schema = f"{_POSITION_SCHEMA}, last_doc_id long, variant long, offset int, edge long, before long, after long"
    texts_with_walks = _with_text(variants, texts, "edges", "variant", "last_doc_id")
    return stage(
        map_texts(texts_with_walks, partial(_extract_steps, window=window), schema)
    )


def _find_repeated_segments(variants: DataFrame, steps: DataFrame) -> DataFrame:
    """Return the first occurrence of each unbranched walk or single edge that appears in multiple documents."""
    edges = (
        steps.groupBy("edge")
        .agg(
            F.min(struct(*_POSITION_COLUMNS)).alias("first"),
            F.max("last_doc_id").alias("last_doc_id"),
            (F.min("before") == F.max("before")).alias("one_way_in"),
            (F.min("after") == F.max("after")).alias("one_way_out"),
        )
        .filter(col("first.doc_id") < col("last_doc_id"))
        .select("first.*", "edge", lit(1).alias("edges"), "one_way_in", "one_way_out")
    )
    unbranched = variants.filter(~col("forks")).select(
        *_POSITION_COLUMNS,
        "variant",
        "edges",
        lit(True).alias("one_way_in"),
        lit(True).alias("one_way_out"),
    )
    return stage(edges.unionByName(unbranched, allowMissingColumns=True))


def _compact_paths(segments: DataFrame) -> DataFrame:
    """Merge segments into maximal non-branching paths, each with its first `edge` or `variant` and `edges` count."""
    segment_ends = segments.filter("one_way_out").select(
        *DOC_KEY,
        (col("start") + col("edges")).alias("start"),
        lit(True).alias("reached"),
    )
    is_path_start = ~(col("one_way_in") & col("reached").isNotNull())
    path_start = F.max(when(is_path_start, col("start"))).over(
        Window.partitionBy(*DOC_KEY).orderBy("start")
    )
    return (
        segments.join(segment_ends, _POSITION_COLUMNS, "left")
        .withColumn("path_start", path_start)
        .groupBy(*DOC_KEY, "path_start")
        .agg(
            *(min_by(column, "start").alias(column) for column in ("edge", "variant")),
            F.sum("edges").alias("edges"),
        )
    )


def _find_occurrences(
    paths: DataFrame,
    steps: DataFrame,
    variants: DataFrame,
    walks: DataFrame,
    window: int,
) -> DataFrame:
    """Return the source position and word count of every occurrence of each path."""
    paths = stage(
        paths.select(
            "edge", "variant", (col("edges") + window - 1).cast("int").alias("words")
        )
    )
    edge_starts = steps.join(paths.drop("variant"), "edge").select(
        "variant", "offset", "words"
    )
    walk_starts = paths.filter(col("variant").isNotNull()).select(
        "variant", lit(0).alias("offset"), "words"
    )
    path_starts = edge_starts.union(walk_starts).join(
        variants.select("variant", "minimizer", "walk"), "variant"
    )
    start = (col("start") + col("offset")).alias("start")
    return walks.join(path_starts, ["minimizer", "walk"]).select(
        *DOC_KEY, start, "words"
    )


def _verify_occurrences(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Keep occurrences whose actual words, compared by digest, also appear in a document with a smaller id."""
    schema = f"{_POSITION_SCHEMA}, words int, digest binary"
    spans = stage(
        map_texts(_with_text(occurrences, texts, "words"), _hash_spans, schema)
    )
    first_docs = aggregate_by_key(
        spans, ["digest"], F.min("doc_id").alias("first_doc_id")
    )
    return (
        spans.join(first_docs, "digest")
        .filter(col("first_doc_id") < col("doc_id"))
        .drop("digest")
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _hash_adjacent_words(
    words: Words,
    hashes: np.ndarray,
    row_idx: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the words immediately before and after each span, or zero at a text boundary."""
    before = np.where(starts > words.bounds[row_idx], hashes[starts - 1], 0)
    after = np.where(
        stops < words.bounds[row_idx + 1], hashes[np.minimum(stops, len(hashes) - 1)], 0
    )
    return before, after


def _take_keys(batch: pa.RecordBatch, row_idx: np.ndarray) -> dict[str, pa.Array]:
    return {name: batch[name].take(row_idx) for name in DOC_KEY}


def _extract_walks(batch: pa.RecordBatch, window: int) -> Columns:
    words = Words.of(batch["text"])
    hashes = words.hashes()
    rolling_hash = RollingHasher(hashes)
    edge_counts = np.maximum(words.counts - window + 1, 0)
    row_idx = arrays.segment_ids(edge_counts)
    starts = arrays.concat_ranges(words.bounds[:-1], edge_counts)

    # Seeds must be long enough to rarely match by chance, but short enough for many edges to share one.
    seed_length = max(1, 2 * window // 5)
    seed_hashes = rolling_hash(np.arange(len(hashes) - seed_length + 1), seed_length)
    minimizers = _sliding_minimum(seed_hashes, window - seed_length + 1)[starts]

    is_walk_start = np.ones(len(starts), bool)
    is_walk_start[1:] = (minimizers[1:] != minimizers[:-1]) | (
        row_idx[1:] != row_idx[:-1]
    )
    edges_per_walk = np.diff(np.flatnonzero(is_walk_start), append=len(starts))
    row_idx = row_idx[is_walk_start]
    starts = starts[is_walk_start]
    lengths = edges_per_walk + window - 1
    before, after = _hash_adjacent_words(
        words, hashes, row_idx, starts, starts + lengths
    )
    return _take_keys(batch, row_idx) | {
        "start": starts - words.bounds[row_idx],
        "edges": edges_per_walk,
        "minimizer": minimizers[is_walk_start],
        "walk": arrays.rehash(
            arrays.rehash(rolling_hash(starts, lengths), before), after
        ),
    }


def _extract_steps(batch: pa.RecordBatch, window: int) -> Columns:
    words = Words.of(batch["text"])
    hashes = words.hashes()
    walk_rows, walks = arrays.unnest(batch["places"])
    walk_idx = arrays.segment_ids(walks["edges"])
    offsets = arrays.concat_ranges(0, walks["edges"])
    row_idx = walk_rows[walk_idx]
    starts_in_doc = walks["start"][walk_idx] + offsets
    starts = words.bounds[row_idx] + starts_in_doc
    before, after = _hash_adjacent_words(
        words, hashes, row_idx, starts, starts + window
    )
    return _take_keys(batch, row_idx) | {
        "start": starts_in_doc,
        "last_doc_id": walks["last_doc_id"][walk_idx],
        "variant": walks["variant"][walk_idx],
        "offset": offsets,
        "edge": RollingHasher(hashes)(starts, window),
        "before": before,
        "after": after,
    }


def _hash_spans(batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"])
    row_idx, spans = arrays.unnest(batch["places"])
    joined_text = memoryview(
        arrays.join_words(words.column(), words.bounds[[0, -1]])[0].as_py()
    )
    byte_offsets = words.letter_bounds + np.arange(len(words.letter_bounds))
    first_word_idx = words.bounds[row_idx] + spans["start"]
    byte_ranges = zip(
        byte_offsets[first_word_idx].tolist(),
        (byte_offsets[first_word_idx + spans["words"]] - 1).tolist(),
    )
    digests = [
        hashlib.blake2b(joined_text[start:stop], digest_size=16).digest()
        for start, stop in byte_ranges
    ]
    return _take_keys(batch, row_idx) | spans | {"digest": digests}


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"])
    row_idx, spans = arrays.unnest(batch["spans"])

    # Pad each text with one extra position so that ranges in adjacent texts are not merged.
    text_offsets = words.bounds + np.arange(len(words.bounds))
    starts = text_offsets[row_idx] + spans["start"]
    size = text_offsets[-1]
    remove_mask = (
        np.cumsum(
            np.bincount(starts, minlength=size)
            - np.bincount(starts + spans["words"], minlength=size)
        )
        > 0
    )
    removed_ranges = np.flatnonzero(np.diff(remove_mask, prepend=False)).reshape(-1, 2)
    range_bounds = np.searchsorted(removed_ranges[:, 0], text_offsets)
    removed_ranges = (
        removed_ranges - text_offsets[arrays.segment_ids(np.diff(range_bounds)), None]
    )

    keep_mask = ~np.delete(remove_mask, text_offsets[1:] - 1)
    output_bounds = arrays.counts_to_offsets(keep_mask)[words.bounds]
    return {
        "doc_id": batch["doc_id"],
        "rows": batch["rows"],
        "n_words": words.counts,
        "n_removed": words.counts - np.diff(output_bounds),
        "text": arrays.join_words(
            words.column().filter(pa.array(keep_mask)), output_bounds
        ),
        "removed": arrays.to_list_array(
            pa.StructArray.from_arrays(list(removed_ranges.T), ["start", "stop"]),
            range_bounds,
        ),
    }
