"""Parse raw JSON documents into records and profile the contents of landed files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    explode,
    inline,
    lit,
    map_from_entries,
    octet_length,
    sha2,
    size,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from eventlayers import schemas
from eventlayers.functions import json_text
from eventlayers.operators import ordered
from eventlayers.scratch import stage
from eventlayers.sources.archive import split_documents


def parse_documents(
    documents: DataFrame, schema: StructType = schemas.RAW_RECORD
) -> DataFrame:
    """Replace each document's `text` with its parsed `records`, or with `corrupt_record` if it is malformed.

    Both are null for a blank document. A truncated array is treated as entirely corrupt, even if its
    first records are valid. If `schema` includes `further_fields`, that field maps each undeclared
    field name to its value as JSON text.
    """
    text = col("text")
    declared_schema = StructType(
        [field for field in schema if field != schemas.FURTHER_FIELDS]
    )
    parsed = documents.withColumn(
        "records", json_text.parse_records(text, declared_schema)
    )
    if schemas.FURTHER_FIELDS in schema.fields:
        known_fields = sorted({*schemas.BRONZE.names, *declared_schema.names})

        def add_extras(record: Column, untyped_record: Column) -> Column:
            extra_fields = json_text.fields_as_json(
                untyped_record, without=known_fields
            )
            return record.withField(
                schemas.FURTHER_FIELDS.name, map_from_entries(extra_fields)
            )

        parsed = parsed.withColumn(
            "records",
            zip_with("records", json_text.parse_untyped_records(text), add_extras),
        )
    is_corrupt = col("records").isNull() & ~json_text.is_blank(text)
    return parsed.withColumn("corrupt_record", when(is_corrupt, text)).drop("text")


def flatten_further_fields(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Flatten `further_fields` into one `field_path`, `field_value` row per string, number or boolean.

    Paths are dot-separated field names and array indexes. Each iteration expands the remaining
    nested values by one level.
    """
    level = df.select(
        *keep_cols, explode(schemas.FURTHER_FIELDS.name).alias("field_path", "json")
    )
    is_nested = substring("json", 1, 1).isin("{", "[")
    all_levels = level
    while not (nested := level.filter(is_nested)).isEmpty():
        children = nested.select(
            *keep_cols, "field_path", inline(json_text.members(col("json")))
        )
        level = stage(
            children.select(
                *keep_cols,
                concat_ws(".", "field_path", "name").alias("field_path"),
                "json",
            )
        )
        all_levels = all_levels.union(level)
    value = json_text.scalar_text(col("json")).alias("field_value")
    return all_levels.filter(~is_nested).select(*keep_cols, "field_path", value)


def explode_records(parsed: DataFrame, lineage_cols: Sequence[str] = ()) -> DataFrame:
    """Explode parsed documents into one row per record, with the document's `lineage_cols` first."""
    # Without the coalesce, Spark would infer an empty-array filter that parses every document again.
    return parsed.select(*lineage_cols, inline(coalesce("records", array())))


def select_corrupt_documents(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("corrupt_record").isNotNull()).drop("records")


def discover_fields(
    documents: DataFrame, declared_schema: StructType = schemas.RAW_RECORD
) -> DataFrame:
    """Return occurrence counts and the first and last landing times per top-level field and JSON type."""
    text = col("text")
    records = documents.filter(json_text.record_count(text).isNotNull()).select(
        "file_id",
        "landed_at",
        explode(json_text.parse_untyped_records(text)).alias("record"),
    )
    fields = records.select(
        "file_id", "landed_at", inline(json_text.field_types(col("record")))
    )
    return fields.groupBy("field_name", "json_type").agg(
        F.count("*").alias("records"),
        count_distinct("file_id").alias("files"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        col("field_name").isin(declared_schema.names).alias("declared"),
    )


def build_file_manifest(files: DataFrame) -> DataFrame:
    """Return each archived file's size, parse counts and status, and the earliest file with the same content."""
    documents = F.filter(split_documents(), lambda text: ~json_text.is_blank(text))
    with_counts = files.withColumn(
        "yields", transform(documents, json_text.record_count)
    )
    valid_counts = array_compact("yields")
    file_stats = with_counts.select(
        "file_id",
        "landed_at",
        sha2("content", 256).alias("content_hash"),
        octet_length("content").cast("long").alias("size_bytes"),
        aggregate(
            valid_counts, lit(0).cast("long"), lambda acc, count: acc + count
        ).alias("record_count"),
        (size("yields") - size(valid_counts)).cast("long").alias("corrupt_documents"),
    )
    order_cols = ["landed_at", "file_id"]
    with_first_copy = ordered.with_window_measures(
        file_stats,
        ["content_hash"],
        order_cols,
        first_copy=ordered.running_agg(F.min, struct(*order_cols)),
    )
    has_records = col("record_count") > 0
    has_corrupt = col("corrupt_documents") > 0
    status = (
        when(has_records & has_corrupt, "partial")
        .when(has_records, "loaded")
        .when(has_corrupt, "corrupt")
        .otherwise("empty")
    )
    return with_first_copy.select(
        "file_id",
        "size_bytes",
        "record_count",
        "corrupt_documents",
        col("first_copy.file_id").alias("first_copy_id"),
        status.alias("status"),
    )
