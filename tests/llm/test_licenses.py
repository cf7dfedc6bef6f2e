import re
from collections import Counter
from itertools import batched

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventlayers.llm import licenses
from eventlayers.llm.license_rules import RULES
from eventlayers.llm.licenses import scan_licenses
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
PHRASES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}

# Synthetic license notices mapped to their expected labels.
NOTICES = {
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
    "GNU Lesser General Public Licence, version 3 or later": "lgpl-3.0",
    "GNU Affero General Public License v3": "agpl-3.0,gpl",
    "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0-or-later",
    "Text: CC BY-NC-SA 4.0. Photos: CC-BY.": "cc-by,cc-by-nc-sa",
    "This is not licensed under the GNU GPL v2. All rights reserved.": "all-rights-reserved",
    "It is not released under the Apache License 2.0": "apache",
    "distribute this software for any purpose with or without fee is hereby granted, provided that": "isc",
    "Alle Rechte vorbehalten, mit Ausnahmen": "all-rights-reserved",
    "The summit license, MIT licenses, émit license and mit license name nothing": "",
}


def brute_force(rows: list[tuple]) -> Counter:
    result = Counter()
    for doc_id, text, *_ in rows:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        matches = {
            i: label
            for label, phrase in PHRASES.items()
            for i in range(len(words))
            if words[i : i + len(phrase)] == phrase
        }
        first = min(matches, default=None)
        last = max(matches, default=None)
        result[
            doc_id,
            len(words),
            len(matches),
            first,
            last,
            ",".join(sorted(set(matches.values()))),
        ] += 1
    return result


def test_base_phrase_positions_match_brute_force_on_edge_cases(spark):
    texts = [
        *NOTICES,
        "MIT_license mit\nLICENSE mit",
        "x general—public license, general public license " * 3000,
    ]
    rows = [
        *enumerate(texts),
        (None, "mit license"),
        (0, "apache license"),
        *make_edge_case_rows(),
    ]
    assert to_multiset(
        scan_licenses(with_conflicting_columns(documents(spark, rows))), *BASE_COLUMNS
    ) == brute_force(rows)


def test_resolves_overlapping_matches_by_priority_and_containment(spark):
    results = (
        scan_licenses(documents(spark, enumerate(NOTICES))).orderBy("doc_id").collect()
    )
    assert dict(zip(NOTICES, (row.labels for row in results))) == NOTICES
    assert results[5].notices == "cc-by-nc-sa:1-5,cc-by:8-10"
    assert [results[i].score for i in (4, 1, 0, 7, 10)] == [1.0, 0.75, 0.5, 0.25, 0.0]


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
@given(st.data())
@pytest.mark.parametrize("rules", list(batched(RULES, 32)))
def test_every_rule_match_contains_its_prefilter_keyword(rules, data):
    for rule in rules:
        assert rule.keyword in data.draw(
            st.from_regex(rule.pattern, fullmatch=True)
        ).split(" "), rule


def test_scan_avoids_python_udfs_and_shuffles_and_splits_each_text_once(
    spark, small_data
):
    scan_df = licenses._apply_rules(
        spark.read.parquet(f"{small_data}/documents.parquet"), RULES
    )
    plan = scan_df._jdf.queryExecution().executedPlan().toString()
    assert (
        not re.search("Python|Arrow|Pandas|Exchange", plan)
        and plan.count("translate(") == 1
    )


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
