"""Synthetic document generators and pure-Python reference implementations of the operators."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def prose(seed, n_words):
    """Generate sentences totalling ``n_words`` random words. Different seeds produce unrelated text."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]
    return " ".join(
        word + "." * (i % 10 == 9 or i == n_words - 1) for i, word in enumerate(words)
    )


def replace_words(text, *positions):
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{position}x{sum(positions)}"
    return " ".join(words)


def documents(spark, texts):
    rows = [
        (doc_id, text, "en", f"source{doc_id}", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, n_chars bigint"
    )


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def read_texts(data_dir, table_name="documents"):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table["text"].to_pylist(), strict=True))


def sha256(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def whitespace_tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_tokens(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def word_ngrams(words, n):
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def lowercase_tokens(text):
    return whitespace_tokens((text or "").translate(_LOWER))


def shingle_set(text):
    words = lowercase_tokens(text)
    return set(word_ngrams(words, min(5, len(words)))) if words else set()


def expected_components(texts, min_jaccard_pct):
    shingles = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    labels = {doc_id: doc_id for doc_id in texts}
    for left_id, right_id in combinations(shingles, 2):
        small, large = sorted((shingles[left_id], shingles[right_id]), key=len)
        if (
            labels[left_id] == labels[right_id]
            or not small
            or 100 * len(small) < min_jaccard_pct * len(large)
        ):
            continue
        overlap = len(small & large)
        if 100 * overlap >= min_jaccard_pct * (len(small) + len(large) - overlap):
            low, high = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return labels


def expected_duplicate_positions(texts, ngram_size=50):
    """Return each document's word positions covered by an n-gram that also occurs in an earlier document."""
    first_doc_by_ngram = {}
    duplicate_positions = defaultdict(set)
    for doc_id in sorted(texts):
        for start, ngram in enumerate(
            word_ngrams(lowercase_tokens(texts[doc_id]), ngram_size)
        ):
            if first_doc_by_ngram.setdefault(hash(ngram), doc_id) < doc_id:
                duplicate_positions[doc_id].update(range(start, start + ngram_size))
    return duplicate_positions


def expected_contamination(texts, benchmark_items):
    """Return each document's word count, contaminated word count and matching benchmark item ids."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        words = alphanumeric_tokens(text)
        for ngram in word_ngrams(words, min(10, len(words))) if words else ():
            item_ids_by_ngram[ngram].add(item_id)
    results = {}
    for doc_id, text in texts.items():
        words = alphanumeric_tokens(text)
        matched_positions = set()
        leaked_item_ids = set()
        for ngram_size in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(word_ngrams(words, ngram_size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + ngram_size))
                    leaked_item_ids |= item_ids_by_ngram[ngram] - {None}
        results[doc_id] = (len(words), len(matched_positions), sorted(leaked_item_ids))
    return results


def expected_pii_spans(text):
    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def is_valid_card(value):
        luhn_terms = (
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def expected_secret_spans(text):
    detectors = (
        (
            "assign",
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            12,
        ),
        ("access", r"(AKIA[A-Z0-9]+)", 18),
        ("hex", r"([0-9a-f]+)", 16),
    )
    findings = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, min_length) in enumerate(detectors)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [span for *_, span in sorted(findings)]


def expected_quality_counts(text):
    words = whitespace_tokens(text)
    lines = [line for line in (text or "").split("\n") if whitespace_tokens(line)]
    counts = Counter(word_ngrams(words, 3))
    repeated = {
        start + i
        for start, ngram in enumerate(word_ngrams(words, 3))
        if counts[ngram] > 1
        for i in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
