"""Licence notice detection with ordered regex rules, using only built-in Spark functions.

A single pass tokenises each text and looks up its words in the rule keywords. Only rules whose keyword
is present are evaluated, so most texts skip all rules. Matches are converted to word spans, and only
the spans are shuffled. A match is suppressed if a higher-priority match overlaps it or an equal-priority
match contains it. For identical spans with equal priority, the earlier rule takes precedence.
"""

import json
import string
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    flatten,
    format_string,
    from_json,
    inline,
    least,
    lit,
    map_keys,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_like,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from eventlayers.llm.corpus import text_or_empty
from eventlayers.llm.license_rules import RULES, Priority, Rule
from eventlayers.llm.tasks import stage

# After ASCII lowercasing, a word is a sequence of digits, lowercase letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_RULE_SCHEMA = (
    "struct<number: int, label: string, priority: int, is_base: boolean, regex: string>"
)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Summarise the licence notices in each input row.

    Returns `doc_id`, `n_words` and a summary of base rule matches: their count (`n_base`), their first and
    last start offsets (`first_word` and `last_word`, zero-based, null if none) and their `base_labels`.
    `labels` combines the base labels with those of all unsuppressed matches. `notices` lists the
    unsuppressed matches with their word spans as `label:start-stop`. Lists are sorted and comma-separated.
    `score` increases with the highest match priority, from 0 for no notice to 1 for verbatim licence text.

    Null text is treated as empty, and texts are never truncated. Rows are scanned independently, so
    duplicate rows and rows with null IDs each get a result. Empty input returns an empty DataFrame.
    """
    scanned = stage(_apply_rules(docs, rules))
    base_start = when(col("is_base"), col("start"))
    is_notice = ~col("suppressed") & col("label").isNotNull()
    notices = sort_array(
        collect_list(when(is_notice, struct("start", "stop", "label")))
    )
    summaries = (
        _resolve_overlaps(_explode_matches(scanned))
        .groupBy("row")
        .agg(
            count(base_start).alias("n_base"),
            F.min(base_start).alias("first_word"),
            F.max(base_start).alias("last_word"),
            _collect_labels(col("is_base")).alias("base_labels"),
            _collect_labels(col("is_base") | is_notice).alias("labels"),
            F.max(
                when(is_notice, col("priority")).when(
                    col("is_base"), Priority.HINT.value
                )
            ).alias("priority"),
            transform(
                notices,
                lambda n: format_string("%s:%d-%d", n["label"], n["start"], n["stop"]),
            ).alias("notices"),
        )
    )
    return scanned.join(summaries, "row", "left").select(
        "doc_id",
        "n_words",
        coalesce("n_base", lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        concat_ws(",", "base_labels").alias("base_labels"),
        concat_ws(",", "labels").alias("labels"),
        least(coalesce("priority", lit(0)) / Priority.WORDING.value, lit(1.0)).alias(
            "score"
        ),
        concat_ws(",", "notices").alias("notices"),
    )


def _collect_labels(condition: Column) -> Column:
    return sort_array(collect_set(when(condition, col("label"))))


def _word_counts(segments: Column) -> Column:
    """Count the words in each segment of `line` by counting spaces, since one space precedes every word."""
    return transform(
        segments, lambda s: octet_length(s) - octet_length(replace(s, lit(" ")))
    )


def _apply_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row's matching rules, with the word counts of each match and of the gap before it."""
    rules_by_keyword = defaultdict(list)
    for index, rule in enumerate(rules):
        rules_by_keyword[rule.keyword].append(
            rule._asdict() | {"number": index, "regex": f" (?:{rule.pattern})(?= )"}
        )
    # Spark constant-folds this into a single literal. One literal per field would bloat the query plan.
    rule_lookup = from_json(
        lit(json.dumps(rules_by_keyword)), f"map<string, array<{_RULE_SCHEMA}>>"
    )

    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    tokenised = docs.select(
        "doc_id", regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0).alias("words")
    )
    with_keywords = tokenised.select(
        "*", array_intersect("words", map_keys(rule_lookup)).alias("keywords")
    )
    line = when(
        size("keywords") > 0, concat(lit(" "), array_join("words", " "), lit(" "))
    )
    lines = with_keywords.select(
        "doc_id",
        size("words").cast("long").alias("n_words"),
        "keywords",
        line.alias("line"),
    )

    def measure_matches(rule: Column) -> Column:
        return struct(
            rule.dropFields("regex").alias("rule"),
            _word_counts(split("line", rule["regex"])).alias("gaps"),
            _word_counts(regexp_extract_all("line", rule["regex"], 0)).alias("lengths"),
        )

    candidate_rules = flatten(
        transform("keywords", lambda keyword: rule_lookup[keyword])
    )
    matching_rules = F.filter(
        candidate_rules, lambda rule: regexp_like("line", rule["regex"])
    )
    row_id = monotonically_increasing_id().alias("row")
    return lines.select(
        row_id,
        "doc_id",
        "n_words",
        transform(matching_rules, measure_matches).alias("hits"),
    )


def _explode_matches(scanned: DataFrame) -> DataFrame:
    """Return one row per match, with its rule and its word span from `start` to `stop` (exclusive)."""
    hits = scanned.select("row", inline("hits")).repartition("row")
    segments = hits.select(
        "row", "rule.*", posexplode(arrays_zip("gaps", "lengths")).alias("turn", "part")
    )
    gap = col("part.gaps")
    length = col("part.lengths")
    stop = F.sum(gap + length).over(Window.partitionBy("row", "number").orderBy("turn"))
    return (
        segments.filter(length.isNotNull())
        .withColumns({"start": stop - length, "stop": stop})
        .drop("turn", "part")
    )


def _resolve_overlaps(matches: DataFrame) -> DataFrame:
    """Flag `suppressed` matches. Overlaps are checked per word position, which has at most one match per rule."""

    def is_suppressed_by(other: Column) -> Column:
        contains = (other["start"] <= col("start")) & (other["stop"] >= col("stop"))
        is_longer = other["stop"] - other["start"] > col("stop") - col("start")
        wins_tiebreak = contains & (is_longer | (other["number"] < col("number")))
        return (other["priority"] > col("priority")) | (
            (other["priority"] == col("priority")) & wins_tiebreak
        )

    overlaps = collect_list(struct("number", "priority", "start", "stop")).over(
        Window.partitionBy("row", "word")
    )
    return (
        matches.withColumn("word", explode(sequence("start", col("stop") - 1)))
        .withColumn("rivals", overlaps)
        .groupBy(*matches.columns)
        .agg(bool_or(exists("rivals", is_suppressed_by)).alias("suppressed"))
    )
