from tests.llm.support import (
    alphanumeric_tokens,
    collect_by_id,
    documents,
    read_texts,
    word_ngrams,
)
from tillwise.llm import queries
from tillwise.llm.license_rules import SIGNATURES
from tillwise.llm.licenses import Match, resolve_overlaps, scan_licenses

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": ["cc-by-nc-sa"],
    "the GNU General Public License, version 3.": ["gpl-3.0"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "GPLv3 or BSD 3-Clause": ["gpl-3.0", "bsd-3-clause"],
    "General Public License as published by the Free Software Foundation; either version 2 of the License, "
    "or (at your option) any later version.": ["gpl-2.0-or-later"],
    "Copyright © 2020. Tous droits réservés.": ["copyright", "reserved"],
    "This is not licensed under the GPL.": [],
    "Please submit license forms; gpls and acc bypass.": [],
    "filler " * 50_000 + "ISC License": ["isc"],
}


def test_notices_get_most_specific_label(spark):
    rows = scan_licenses(documents(spark, NOTICES)).collect()
    assert {
        row.text: [match.label for match in row.licenses] for row in rows
    } == NOTICES
    assert all(
        (row.license_score > 0) == bool(row.licenses) and row.license_score <= 1
        for row in rows
    )


def test_prefilter_accepts_all_literal_signatures(spark):
    rules = [
        (label, pattern)
        for level in SIGNATURES.values()
        for label in level
        for pattern in level[label]
    ]
    label_by_literal = {
        pattern: label for label, pattern in rules if pattern.replace(" ", "").isalnum()
    }
    rows = scan_licenses(documents(spark, label_by_literal)).collect()
    assert {row.text: row.licenses[0].label for row in rows} == label_by_literal


def test_resolves_overlaps_by_containment_then_priority_then_length():
    outer = Match(0, 6, "outer", 50)
    inner = Match(1, 3, "inner", 90)
    low_priority = Match(10, 20, "weak", 30)
    high_priority = Match(19, 21, "strong", 70)
    disjoint = Match(21, 22, "apart", 30)
    assert resolve_overlaps([inner, disjoint, low_priority, outer, high_priority]) == [
        outer,
        high_priority,
        disjoint,
    ]


def test_counts_rights_phrases_at_any_position(spark, corpus_dir):
    rows = collect_by_id(queries.licenses(spark, corpus_dir))
    for doc_id, text in read_texts(corpus_dir).items():
        words, row = alphanumeric_tokens(text), rows[doc_id]
        matches = {
            start: label
            for phrase, label in queries.RIGHTS_PHRASES.items()
            for start, ngram in enumerate(word_ngrams(words, len(phrase.split())))
            if " ".join(ngram) == phrase
        }
        assert row[1:5] == (
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        ), text
        assert row.base_labels == ",".join(sorted(set(matches.values())))
        assert set(matches.values()) <= set(row.labels.split(","))
