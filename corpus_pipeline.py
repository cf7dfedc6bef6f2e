"""From raw documents to packed training sequences.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

DATA_DIR holds `documents.parquet` and `labels.parquet`. Each stage gets all that the one before it kept.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from eventlayers.llm import (
    exact_duplicates,
    mixing,
    near_duplicates,
    packing,
    quality,
    queries,
)
from eventlayers.llm.tasks import workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.co_train(docs, queries.load(spark, sf_dir, "labels")).filter(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_duplicates.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the configured source mix. Upsampled documents appear as duplicate rows."""
    return mixing.mix_sources(docs, **queries.MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packing layout: the position of each document chunk and a checksum of its token IDs."""
    return queries.build_packing_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Callable]] = STAGES
) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet in the shared checkpoint directory."""
    docs = queries.load(spark, sf_dir, "documents")
    for _, stage in stages:
        with workspace(spark) as checkpoint:
            docs = checkpoint(stage(spark, docs, sf_dir))
    return docs


def build_training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like `run`, but return one row per sequence with its token IDs instead of the packing layout."""
    chunks = queries.build_sequence_pieces(run(spark, sf_dir, STAGES[:-1]))
    return packing.assemble_sequences(packing.pack(chunks, queries.SEQUENCE_TOKENS))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    build_training_sequences(session, arguments.data_dir).write.parquet(
        arguments.output_dir
    )
