"""Detect benchmark contamination in training documents using winnowing (Schleimer, Wilkerson and Aiken 2003).

The fingerprint of a window of words is the minimum of its k-gram hashes. Identical windows select the same fingerprint
at the same offset, so joining on fingerprints finds every shared window without looking up most k-grams. Each
candidate match is then expanded to its full window and verified word for word. Only built-in Spark functions are used.
"""

from collections.abc import Callable
from functools import reduce
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from tillwise.llm.rows import join_lookup, row_key, checkpoint_to_scratch, text_or_empty
from tillwise.llm.spans import let

# Matches runs of any characters except ASCII punctuation, whitespace and control characters.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

# A benchmark fingerprint index larger than this uses a shuffle join instead of a broadcast join.
MAX_BROADCAST_BYTES = 128 * 1024**2
_BYTES_PER_INDEX_ROW = 64

# Each k-gram is packed into one long (hash in the high bits, position in the low bits), so a window's minimum also
# carries its position.
_POSITION_MASK = (1 << 30) - 1

_WINDOWS_PER_ROW = 8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    gram_words: int = 5,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add the contamination columns ``n_words``, ``n_hit``, ``leaked_items`` and ``leaked_spans`` to ``docs``.

    ``leaked_items`` lists the matching benchmark item ids, ``leaked_spans`` holds the matched ranges as word offsets,
    and ``n_hit`` is the total number of words in those ranges.

    A benchmark item (``item_id``, ``text``) matches a document if they share ``window_words`` consecutive words, or
    the whole item if it is shorter. Matching ignores ASCII case and punctuation. Items with no words never match,
    duplicate items count once, and items with a null id contribute spans but are omitted from ``leaked_items``. See
    the package docstring for document edge cases.
    """
    if not 1 <= gram_words <= window_words:
        raise ValueError("gram_words must lie between 1 and window_words.")
    windows = checkpoint_to_scratch(
        _benchmark_windows(benchmark, window_words, gram_words)
    )
    scheme_counts = {
        (gram_size, grams_per_window): count
        for gram_size, grams_per_window, count in windows.groupBy("gram", "reach")
        .count()
        .collect()
    }
    should_broadcast = (
        sum(scheme_counts.values()) * _BYTES_PER_INDEX_ROW <= max_broadcast_bytes
    )

    def find_candidates(gram_size: int, grams_per_window: int) -> DataFrame:
        scheme_windows = windows.where(
            (col("gram") == gram_size) & (col("reach") == grams_per_window)
        )
        # Deduplicate across items so each fingerprint has at most one row per offset and length, limiting join fan-out.
        index = scheme_windows.select("fingerprint", "offset", "length").distinct()
        start = col("position") - col("offset")
        candidate_words = F.slice(
            "context", greatest(start - col("context_start"), lit(0)) + 1, col("length")
        )
        return (
            _fingerprints(docs, gram_size, grams_per_window, window_words)
            .join(broadcast(index) if should_broadcast else index, "fingerprint")
            .where(start >= 0)
            .select(
                "row_key",
                start.alias("start"),
                "length",
                array_join(candidate_words, " ").alias("phrase"),
            )
        )

    candidates = reduce(
        DataFrame.unionByName,
        (
            find_candidates(*scheme)
            for scheme in sorted(scheme_counts) or [(gram_words, 1)]
        ),
    )
    span = struct("start", (col("start") + col("length")).alias("end"))
    matches = checkpoint_to_scratch(
        candidates.join(
            windows.select("phrase", "length", "item_id"), ["phrase", "length"]
        )
        .groupBy("row_key")
        .agg(
            sort_array(collect_set("item_id")).alias("items"),
            sort_array(collect_set(span)).alias("spans"),
        )
        .withColumn("spans", _merge_spans(col("spans")))
    )

    def build_result(match: Column) -> Column:
        spans = coalesce(match["spans"], array())
        n_hit = aggregate(
            spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        )
        return struct(
            regexp_count(text_or_empty(), lit(WORD)).cast("long").alias("n_words"),
            n_hit.alias("n_hit"),
            coalesce(match["items"], array()).alias("leaked_items"),
            spans.alias("leaked_spans"),
        )

    return join_lookup(docs, row_key(), matches, build_result)


def _benchmark_windows(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return each item's sliding windows as ``phrase`` rows, with the fingerprint and its ``offset`` in the window.

    A fingerprinting scheme (``gram``, ``reach``) selects the minimum hash among ``reach`` k-grams of ``gram`` words.
    The winnowing guarantee does not cover items shorter than a window, so their first k-gram is matched against all
    document k-grams instead. Each scheme requires a full corpus scan, so k-gram sizes for short items are restricted
    to powers of two.
    """
    words, length = col("words"), col("length")
    is_full_window = length == window_words
    short_gram_size = F.pow(
        2, F.length(F.bin(least(length, lit(gram_words)))) - 1
    ).cast("int")
    grams = _build_array(
        col("reach"),
        lambda i: _pack_fingerprint(xxhash64(F.slice("hashes", i + 1, col("gram"))), i),
    )
    windows = _build_array(
        F.size(words) - length + 1, lambda i: F.slice(words, i + 1, length)
    )
    return (
        benchmark.select("item_id", _tokenize().alias("words"))
        .withColumn("length", least(F.size(words), lit(window_words)))
        .where(length > 0)
        .withColumn("window", explode(windows))
        .withColumn("gram", when(is_full_window, gram_words).otherwise(short_gram_size))
        .withColumn(
            "reach", when(is_full_window, window_words - gram_words + 1).otherwise(1)
        )
        .withColumn("hashes", transform("window", lambda word: xxhash64(word)))
        .withColumn("chosen", array_min(grams))
        .select(
            "item_id",
            "length",
            "gram",
            "reach",
            array_join("window", " ").alias("phrase"),
            *_unpack_fingerprint("offset"),
        )
        .distinct()
    )


def _fingerprints(
    docs: DataFrame, gram_size: int, grams_per_window: int, window_words: int
) -> DataFrame:
    """Return the winnowed document fingerprints, each with the ``context`` words its enclosing windows can cover.

    Each intermediate row covers several adjacent windows, with one column per word hash and per k-gram. Unlike
    higher-order array functions, this runs in whole-stage codegen, which also defers slicing ``context`` until a row
    matches when the benchmark is broadcast.
    """
    words = col("words")
    block_start = col("first")
    gram_count = _WINDOWS_PER_ROW + grams_per_window - 1
    hashes = {
        f"word{n}": xxhash64(get(words, block_start + n))
        for n in range(gram_count + gram_size - 1)
    }
    grams = {
        f"gram{n}": _pack_fingerprint(
            xxhash64(*list(hashes)[n : n + gram_size]), block_start + n
        )
        for n in range(gram_count)
    }
    minima = {
        f"min{n}": reduce(least, map(col, list(grams)[n : n + grams_per_window]))
        for n in range(_WINDOWS_PER_ROW)
    }
    distinct_minima = [
        "min0",
        *(when(curr != prev, curr) for prev, curr in pairwise(map(col, minima))),
    ]
    return (
        docs.select(row_key(), _tokenize().alias("words"))
        .withColumn(
            "first", explode(sequence(lit(0), F.size(words), lit(_WINDOWS_PER_ROW)))
        )
        .withColumns(hashes)
        .withColumns(grams)
        .withColumns(minima)
        .withColumn("chosen", explode(array(*distinct_minima)))
        .select("row_key", "words", *_unpack_fingerprint("position"))
        .withColumn(
            "context_start", greatest(col("position") - grams_per_window + 1, lit(0))
        )
        .withColumn(
            "context",
            F.slice(
                words, col("context_start") + 1, grams_per_window - 1 + window_words
            ),
        )
        .drop("words")
    )


def _tokenize() -> Column:
    text = text_or_empty()
    # ``lower`` is much faster than ``translate`` but also changes non-ASCII letters, so use it only on ASCII text.
    is_ascii = octet_length(text) == F.length(text)
    lowercased = when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    return regexp_extract_all(lowercased, lit(WORD), 0)


def _pack_fingerprint(gram_hash: Column, position: Column) -> Column:
    return gram_hash.bitwiseAND(~_POSITION_MASK) + position


def _unpack_fingerprint(position_alias: str) -> list[Column]:
    packed = col("chosen")
    return [
        shiftright(packed, _POSITION_MASK.bit_length()).alias("fingerprint"),
        packed.bitwiseAND(_POSITION_MASK).cast("int").alias(position_alias),
    ]


def _build_array(size: Column, func: Callable[[Column], Column]) -> Column:
    """Build the array ``[func(0), ..., func(size - 1)]``, which is empty if ``size`` is not positive."""
    return transform(array_repeat(lit(0), size), lambda _, i: func(i))


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent word spans."""

    def positions_to_spans(positions: Column) -> Column:
        next_positions = transform(positions, lambda position: position + 1)
        starts = array_except(positions, next_positions)
        ends = array_except(next_positions, positions)
        return zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    covered_positions = flatten(
        transform(spans, lambda span: sequence(span["start"], span["end"] - 1))
    )
    return let(sort_array(array_distinct(covered_positions)), positions_to_spans)
