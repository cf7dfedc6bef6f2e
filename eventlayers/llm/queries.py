"""Queries that run each corpus operator with production settings on a directory of `<table>.parquet` datasets.

When an operator outputs text or token ids, the query returns their checksum instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from eventlayers.llm import (
    exact_duplicates,
    licenses,
    mixing,
    near_duplicates,
    packing,
    quality,
    substrings,
    token_store,
    vector_search,
)
from eventlayers.llm.tokenizing import Vocabulary
from eventlayers.scratch import create_scratch_dir

MIX_CONFIG = {
    "weighting": mixing.cyclic_weights([5, 2, 1]),
    "total_share": 1.5,
    "max_repeats": 2.0,
}

SEQUENCE_TOKENS = 2048
SEQUENCE_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_END_ID = 0
STORE_VOCABULARY = "word_bpe_49k.json"
STORE_END_ID = 2


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document and checksum the remaining text."""
    cleaned = substrings.remove_repeated_passages(
        load(spark, data_dir, "documents"), window=50
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring ASCII case."""
    groups = exact_duplicates.find_exact_duplicates(load(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a 0.8 similarity threshold."""
    return near_duplicates.find_near_duplicates(
        load(spark, data_dir, "documents")
    ).drop("text_key")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-train a classifier from the labels and return each document's probability of being high quality."""
    docs = load(spark, data_dir, "documents")
    return quality.co_train(docs, load(spark, data_dir, "labels")).score(docs)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences that each document names or quotes."""
    return licenses.scan_licenses(load(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by inner product, with vectors quantised to steps of 1/64."""
    vector = vector_search.quantise("embedding", 64).alias("vector")
    vectors = load(spark, data_dir, "embeddings").select("vec_id", vector)
    return vector_search.PivotIndex.build(vectors).search(
        vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, along with its source's target."""
    return mixing.plan_mix(load(spark, data_dir, "documents"), **MIX_CONFIG).drop(
        "text_key"
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read each one back through the store's index."""
    docs = load(spark, data_dir, "documents")
    store_dir = create_scratch_dir(spark, "tokens")
    store = token_store.TokenStore.write(
        docs, Vocabulary.load(STORE_VOCABULARY), STORE_END_ID, store_dir
    )
    fetched = store.read(token_store.get_store_keys(docs))
    return fetched.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def build_sequence_pieces(docs: DataFrame) -> DataFrame:
    return packing.tokenize_and_split(
        docs, Vocabulary.load(SEQUENCE_VOCABULARY), SEQUENCE_END_ID, SEQUENCE_TOKENS
    )


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Return the sequence id and offset of each piece of `docs`, with a checksum of its token ids."""
    return packing.pack(
        build_sequence_pieces(docs).withColumn("ids_crc32", crc32("ids")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences using best-fit bin packing."""
    return build_packing_layout(load(spark, data_dir, "documents"))
