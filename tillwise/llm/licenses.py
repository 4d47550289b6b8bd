"""Detect licenses and rights notices using prioritized signature rules.

A single Aho-Corasick pass finds all rule keywords, and each rule's regex is evaluated only where its keyword occurs.
Overlaps are then resolved, so that "GNU Lesser General Public License, version 3" matches LGPL 3.0 but not GPL.
"""

import re
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Mapping, Sequence
from operator import attrgetter
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.llm.batches import ASCII_FOLD, make_text_udf
from tillwise.llm.license_rules import NO_LICENSE, SIGNATURES, Priority
from tillwise.llm.rows import with_struct_fields

_MATCH = "struct<start: bigint, end: bigint, label: string, priority: bigint>"
_RESULT = f"n_words bigint, licenses array<{_MATCH}>, phrase_matches array<{_MATCH}>, license_score double"
_ARROW_MATCHES = pa.list_(
    pa.struct(
        {"start": "int64", "end": "int64", "label": "string", "priority": "int64"}
    )
)
_ARROW_RESULT = pa.struct(
    {
        "n_words": "int64",
        "licenses": _ARROW_MATCHES,
        "phrase_matches": _ARROW_MATCHES,
        "license_score": "double",
    }
)

# Sentinel priority for watched phrases, which are excluded from overlap resolution.
_WATCHED_PHRASE_PRIORITY = 0


class Match(NamedTuple):
    start: int
    end: int
    label: str
    priority: int


def scan_licenses(
    docs: DataFrame,
    watched_phrases: Mapping[str, str] | None = None,
    signatures: Mapping[int, Mapping[str, Sequence[str]]] = SIGNATURES,
) -> DataFrame:
    """Add ``n_words``, the detected ``licenses``, and a ``license_score`` from 0 to 1 for the highest-priority match.

    Each match has ``start`` and ``end`` (exclusive) word offsets. ``watched_phrases`` maps lowercase phrases to labels;
    every occurrence is listed in ``phrase_matches``, regardless of overlaps. Null or empty text has no matches and
    scores 0. See the package docstring for other edge cases.
    """
    rules = [
        (_WATCHED_PHRASE_PRIORITY, label, phrase)
        for phrase, label in (watched_phrases or {}).items()
    ]
    for priority, patterns_by_label in signatures.items():
        rules += [
            (int(priority), label, pattern)
            for label, patterns in patterns_by_label.items()
            for pattern in patterns
        ]
    automaton = _build_keyword_automaton(rules)

    def scan_text(text: bytes) -> tuple:
        words = text.translate(ASCII_FOLD).split()
        matches = _find_matches(
            automaton, b" ".join([b"", *words, b""]).decode("latin-1")
        )
        licenses = [
            match for match in resolve_overlaps(matches) if match.label != NO_LICENSE
        ]
        score = max((match.priority for match in licenses), default=0) / max(Priority)
        return (
            len(words),
            licenses,
            [match for match in matches if match.priority == _WATCHED_PHRASE_PRIORITY],
            score,
        )

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scan_text(text) for text in texts.cast(pa.binary()).to_pylist()],
            _ARROW_RESULT,
        )

    return with_struct_fields(docs, make_text_udf(scan_batch, _RESULT)("text"))


def resolve_overlaps(matches: Sequence[Match]) -> list[Match]:
    """Drop matches contained in a longer match, then resolve remaining overlaps by keeping the higher priority."""
    outermost, max_end = [], 0
    for match in sorted(
        matches,
        key=lambda match: (match.start, -match.end, -match.priority, match.label),
    ):
        if match.end > max_end and match.priority != _WATCHED_PHRASE_PRIORITY:
            outermost.append(match)
            max_end = match.end
    resolved: list[Match] = []
    for match in sorted(
        outermost, key=lambda match: (-match.priority, match.start - match.end)
    ):
        index = bisect_left(resolved, match.end, key=attrgetter("start"))
        if not index or resolved[index - 1].end <= match.start:
            insort(resolved, match)
    return resolved


def _build_keyword_automaton(
    rules: Sequence[tuple[int, str, str]],
) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that maps each keyword to its compiled rules.

    Like the scanned text, keywords and patterns are UTF-8 bytes decoded as Latin-1 (one character per byte).
    """
    rules_by_keyword = defaultdict(list)
    for priority, label, signature in rules:
        pattern = " " + signature.encode().decode("latin-1")
        keyword = re.match(r"(?:[^\\(\[~#](?!\?))+", pattern)[0]
        expanded = re.sub(r"#(\d)", r"(?:version |v ?)?\1(?: 0)?", pattern).replace(
            "~", "(?: [^ ]+){0,8}? "
        )
        rules_by_keyword[keyword].append(
            (re.compile(f"{expanded}(?= )", re.ASCII), label, priority)
        )
    automaton = ahocorasick.Automaton()
    for keyword, keyword_rules in rules_by_keyword.items():
        automaton.add_word(keyword, (len(keyword), keyword_rules))
    automaton.make_automaton()
    return automaton


def _find_matches(automaton: ahocorasick.Automaton, text: str) -> list[Match]:
    """Return all matches ordered by start offset. Each word in ``text`` must be preceded by exactly one space."""
    matches, position, word_index = [], 0, 0
    candidates = [
        (end_index + 1 - length, rules)
        for end_index, (length, rules) in automaton.iter(text)
    ]
    for start, rules in sorted(candidates, key=lambda candidate: candidate[0]):
        position, word_index = start, word_index + text.count(" ", position, start)
        for regex, label, priority in rules:
            if match := regex.match(text, start):
                matches.append(
                    Match(word_index, word_index + match[0].count(" "), label, priority)
                )
    return matches
