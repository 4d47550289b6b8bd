"""Deduplicate passages across documents using compact windows (Peng, Wang and Deng 2023).

A text is a sequence of tokens, one per word shingle. Under a random ordering of the tokens, each node of the text's
Cartesian tree is a compact window: it represents all subsequences whose MinHash is that node's token. Only about
2n / t windows are wide enough for a passage of t tokens, so they index every passage at a fraction of the text's size.

1. Join each window to the earliest document with the same MinHash, so many copies form a star rather than a clique.
2. Run an interval sweep to find the spans of each document where enough hash functions collide at once.
3. Verify each span token by token against the documents it collides with.
4. Compare the unresolved parts of each span with every earlier document that shares their MinHashes, because the
   earliest one may contain only a phrase or a less similar version. This runs in tiles of bounded size, with
   identical source slices deduplicated.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from tillwise.llm.batches import (
    Ragged,
    chunk_slices,
    permutation_multipliers,
    concat_ranges,
    shingle_hashes,
    make_text_udf,
    word_hashes,
)
from tillwise.llm.rows import (
    join_lookup,
    row_key,
    checkpoint_to_scratch,
    with_struct_fields,
)
from tillwise.sources.scratch import new_scratch_path, scratch_scope

# Target number of slices on each side of a tile. Skewed MinHash keys with more are split across multiple tiles.
TILE_SLICES = 2048

_PASSAGES = "array<struct<start: bigint, end: bigint>>"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Break ties between equal tokens by position times this odd multiplier, to keep the tree shallow for repetitive text.
_SCATTER = 0x9E3779B1
_GATHER = pow(_SCATTER, -1, 1 << 32)
_LOW_HALF = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class PassageDedupConfig:
    """Length and similarity thresholds for passage deduplication.

    A duplicate passage has at least ``min_words`` words and a shingle Jaccard similarity of at least ``similarity``
    to earlier text. It is selected for verification if ``min_collisions`` of its ``hash_count`` MinHashes occur in
    earlier documents. This always holds for exact duplicates and, with the defaults, for 94% of minimum-length
    passages exactly at the threshold.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hash_count: int = 5
    min_collisions: int = 3

    @property
    def min_tokens(self) -> int:
        return self.min_words - self.shingle_words + 1

    @property
    def min_common(self) -> int:
        """Minimum shared tokens for a match. Two sets of t tokens sharing h have Jaccard similarity h / (2 t - h)."""
        return math.ceil(2 * self.min_tokens * self.similarity / (1 + self.similarity))


def remove_repeated_passages(
    docs: DataFrame, search: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Add ``repeated_passages``, ``n_repeated_words`` and ``deduplicated_text`` to each document.

    Each passage has ``start`` and exclusive ``end`` word offsets, and the ``source_id`` of a document with a smaller
    id that contains it; passages from different sources may overlap. The earliest document keeps the passage, and
    ``shares_passage`` flags both that document and the later ones. Text is split on ASCII whitespace and A-Z is
    lowercased for matching.

    Rows with the same id are not compared with each other, so repeats within a document are kept. Rows with a null id
    or text are left unchanged. See the package docstring for other edge cases.
    """
    texts = docs.select("doc_id", "text").dropna()
    windows = _shared_windows(texts, search)
    collisions = windows.where("source_id < doc_id")
    candidates = checkpoint_to_scratch(_candidate_spans(collisions, search))
    tokens = checkpoint_to_scratch(_candidate_tokens(texts, candidates, search))
    verified = checkpoint_to_scratch(_verify_candidates(tokens, candidates, search))
    unresolved = checkpoint_to_scratch(
        _unresolved_windows(verified, collisions, search)
    )

    passage = struct("start", "end", col("source.doc_id").alias("source_id"))
    passages = checkpoint_to_scratch(
        verified.select("row_key", "source", inline("verified"))
        .unionByName(_search_all_sources(unresolved, windows, tokens, search))
        .groupBy("row_key", "source")
        .agg(collect_set(struct("start", "end")).alias("pieces"))
        .select("row_key", "source", inline(_merge_passages(col("pieces"))))
        .select(
            passage.alias("passage"),
            posexplode(array("source", "row_key")).alias("is_copy", "row_key"),
        )
        .groupBy("row_key")
        .agg(
            sort_array(collect_set(when(col("is_copy") == 1, col("passage")))).alias(
                "passages"
            )
        )
    )

    def build_passage_fields(match: Column) -> Column:
        repeated_passages = coalesce(match["passages"], array())
        return struct(
            match.isNotNull().alias("shares_passage"),
            repeated_passages.alias("repeated_passages"),
        )

    strip_udf = arrow_udf(
        _strip_passages, "n_repeated_words bigint, deduplicated_text string"
    )
    return with_struct_fields(
        join_lookup(docs, row_key(), passages, build_passage_fields),
        strip_udf("text", "repeated_passages"),
    )


def wide_nodes(
    tokens: Ragged, order: np.uint64, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``left``, ``centre`` and exclusive ``right`` for Cartesian tree nodes spanning at least ``width`` tokens.

    The trees for all rows are built together, level by level: each span is split at its minimum token, its root.
    """
    tie_breakers = (
        np.arange(len(tokens.values), dtype=np.uint64) * np.uint64(_SCATTER)
    ) & _LOW_HALF
    ranks = np.append((tokens.values * order) & ~_LOW_HALF | tie_breakers, np.uint64(0))
    spans = np.stack([tokens.offsets[:-1], tokens.offsets[1:]], axis=1)
    nodes = [np.empty((3, 0), np.int64)]
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= width]):
        min_ranks = np.minimum.reduceat(ranks, spans.ravel())[::2]
        centre = ((min_ranks * np.uint64(_GATHER)) & _LOW_HALF).astype(np.int64)
        left, right = spans.T
        nodes.append(np.stack([left, centre, right]))
        spans = np.stack([left, centre, centre + 1, right], axis=1).reshape(-1, 2)
    return tuple(np.concatenate(nodes, axis=1))


def _compact_windows(texts: DataFrame, search: PassageDedupConfig) -> DataFrame:
    """Return the ``first`` and ``last`` start token of the minimum-length passages per document and ``minhash``."""
    width = search.min_tokens

    def compute_windows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens = shingle_hashes(word_hashes(batch["text"]), search.shingle_words)
        token_rows = tokens.owners()
        doc_ids = batch["doc_id"].cast(pa.int64())
        for order in permutation_multipliers(search.hash_count):
            left, centre, right = wide_nodes(tokens, order, width)
            row_offsets = tokens.offsets[token_rows[centre]]
            windows = {
                "doc_id": doc_ids.take(token_rows[centre]),
                "minhash": (tokens.values[centre] * order).view(np.int64),
                "first": (np.maximum(left, centre - width + 1) - row_offsets).astype(
                    np.int32
                ),
                "last": (np.minimum(centre, right - width) - row_offsets).astype(
                    np.int32
                ),
            }
            grouped = (
                pa.table(windows)
                .take(np.argsort(centre))
                .group_by(["doc_id", "minhash"], use_threads=False)
            )
            yield from grouped.aggregate(
                [("first", "min"), ("last", "max")]
            ).rename_columns([*windows]).to_batches()

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(pc.binary_length(batch["text"]).to_numpy()):
                yield from compute_windows(batch[chunk])

    return texts.mapInArrow(
        index_batches, "doc_id bigint, minhash bigint, first int, last int"
    )


def _shared_windows(texts: DataFrame, search: PassageDedupConfig) -> DataFrame:
    """Return windows whose MinHash occurs in multiple documents, each joined to the earliest document's window.

    The full window index is about as large as the texts, so it is deleted as soon as the result is written.
    """
    spark = texts.sparkSession
    output_path = new_scratch_path(spark)
    with scratch_scope(spark):
        windows = checkpoint_to_scratch(_compact_windows(texts, search))
        sources = windows.groupBy("minhash").agg(
            F.min("doc_id").alias("source_id"),
            min_by("first", "doc_id").alias("source_first"),
            min_by("last", "doc_id").alias("source_last"),
            count("*").alias("holders"),
        )
        shared = checkpoint_to_scratch(
            windows.join(
                checkpoint_to_scratch(sources.where("holders > 1").drop("holders")),
                "minhash",
            )
        )
        shared.write.parquet(output_path)
    return spark.read.schema(shared.schema).parquet(output_path)


def _candidate_spans(collisions: DataFrame, search: PassageDedupConfig) -> DataFrame:
    """Find candidate spans by sweeping over each document's window endpoints and tracking the overlap depth.

    A span is a run of overlapping windows, and is a candidate if its depth reaches ``min_collisions``. Return one row
    per span and source, with the token ranges to compare on both sides and the range of start positions,
    ``deep_first`` to ``deep_last``, at which enough hashes collide.
    """
    events = array(
        struct(col("first").alias("at"), lit(1).alias("step")),
        struct((col("last") + 1).alias("at"), lit(-1).alias("step")),
    )
    sweep_window = Window.partitionBy("doc_id").orderBy("at", "step", "minhash")
    running_window = sweep_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    span_window = Window.partitionBy("doc_id", "stretch")
    depth = col("depth")
    is_start = col("step") == 1
    return (
        collisions.select("*", inline(events))
        .withColumn("depth", F.sum("step").over(running_window))
        .withColumn("stretch", count_if(is_start & (depth == 1)).over(running_window))
        .groupBy("doc_id", "stretch", "source_id")
        .agg(
            *(F.min(name).alias(name) for name in ("first", "source_first")),
            *(F.max(name).alias(name) for name in ("last", "source_last")),
            F.min(when(depth >= search.min_collisions, col("at"))).alias("deep_first"),
            F.max(
                when(depth - col("step") >= search.min_collisions, col("at") - 1)
            ).alias("deep_last"),
        )
        .withColumns(
            {
                "deep_first": F.min("deep_first").over(span_window),
                "deep_last": F.max("deep_last").over(span_window),
            }
        )
        .where(col("deep_first").isNotNull())
        .drop("stretch")
    )


def _candidate_tokens(
    texts: DataFrame, candidates: DataFrame, search: PassageDedupConfig
) -> DataFrame:
    """Return the ``tokens`` of the documents on either side of a candidate pair.

    This covers every document that shares enough MinHashes with a passage: each is either the earliest source of one
    of them or a candidate itself.
    """

    def tokenise(chunk: pa.Array) -> pa.Array:
        tokens = shingle_hashes(word_hashes(chunk), search.shingle_words)
        return Ragged(tokens.values.astype(np.uint32), tokens.offsets).to_binary()

    candidate_ids = candidates.select(
        explode(array("doc_id", "source_id")).alias("doc_id")
    ).distinct()
    return (
        texts.join(candidate_ids, "doc_id", "left_semi")
        .select(
            "doc_id",
            row_key(),
            make_text_udf(tokenise, "binary")("text").alias("tokens"),
        )
        .distinct()
    )


def _tokens_between(first: str, last: str, search: PassageDedupConfig) -> Column:
    return substring(
        "tokens", 4 * col(first) + 1, 4 * (col(last) - col(first) + search.min_tokens)
    )


def _verify_candidates(
    tokens: DataFrame, candidates: DataFrame, search: PassageDedupConfig
) -> DataFrame:
    """Join each candidate to its document and source token slices, and compare the two."""

    def compare_pairs(pairs: pa.Array) -> pa.Array:
        starts, ends = zip(*(_compare_slices(search, **pair.as_py()) for pair in pairs))
        return _to_struct_lists(start=starts, end=ends)

    return (
        candidates.join(tokens.toDF("source_id", "source_key", "tokens"), "source_id")
        .withColumn("source", _tokens_between("source_first", "source_last", search))
        .drop("tokens")
        .join(tokens, "doc_id")
        .withColumn("own", _tokens_between("first", "last", search))
        .withColumn(
            "verified",
            arrow_udf(compare_pairs, _PASSAGES)(struct("own", "source", "first")),
        )
        .select(
            "row_key",
            col("source_key").alias("source"),
            "verified",
            "deep_first",
            "deep_last",
        )
    )


def _unresolved_windows(
    verified: DataFrame, collisions: DataFrame, search: PassageDedupConfig
) -> DataFrame:
    """Clip each window to the start positions where enough hashes collide and a passage would overlap a gap.

    A gap is a range of words not covered by a verified passage, from ``gap_start`` to ``gap_end`` (exclusive).
    """
    gaps = zip_with(
        array_prepend(col("removed.end"), 0),
        array_append(col("removed.start"), 2**31 - 1),
        lambda start, end: struct(start.alias("gap_start"), end.alias("gap_end")),
    )
    unresolved_ranges = (
        verified.groupBy("row_key", "deep_first", "deep_last")
        .agg(flatten(collect_list("verified")).alias("removed"))
        .withColumn("removed", _merge_passages(col("removed")))
        .select("row_key", "row_key.doc_id", "deep_first", "deep_last", inline(gaps))
        .withColumn(
            "deep_first",
            greatest("deep_first", col("gap_start") - search.min_words + 1),
        )
        .withColumn("deep_last", least("deep_last", col("gap_end") - 1))
        .where("gap_start < gap_end and deep_first <= deep_last")
    )
    first = greatest("first", "deep_first").cast("int")
    last = least("last", "deep_last").cast("int")
    return (
        collisions.join(unresolved_ranges, "doc_id")
        .where(first <= last)
        .select(
            "row_key",
            "minhash",
            first.alias("first"),
            last.alias("last"),
            "gap_start",
            "gap_end",
        )
    )


def _search_all_sources(
    unresolved: DataFrame,
    windows: DataFrame,
    tokens: DataFrame,
    search: PassageDedupConfig,
) -> DataFrame:
    """Find passages that unresolved windows (the probes) share with any earlier document that has the same MinHash."""
    # Pad the windows, because a passage may continue past a changed word at a window boundary.
    padding = search.min_tokens - search.min_common
    padded_bounds = {
        "first": greatest(col("first") - padding, lit(0)),
        "last": col("last") + padding,
    }
    window_tokens = _tokens_between("first", "last", search)
    probes = unresolved.withColumns(padded_bounds)
    max_probe_ids = unresolved.groupBy("minhash").agg(
        F.max("row_key.doc_id").alias("latest")
    )
    source_windows = checkpoint_to_scratch(
        windows.join(checkpoint_to_scratch(max_probe_ids), "minhash")
        .where("doc_id < latest")
        .withColumns(padded_bounds)
        .join(tokens, "doc_id")
        .groupBy("minhash", xxhash64(window_tokens))
        .agg(F.min(struct("row_key", "first", "last")).alias("earliest"))
        .select("minhash", "earliest.*")
    )

    slices = probes.unionByName(source_windows, allowMissingColumns=True)
    is_probe = col("gap_start").isNotNull()
    sides = {"probe_block": is_probe, "holder_block": ~is_probe}
    block_counts = (
        ceil(count_if(side) / TILE_SLICES).alias(name) for name, side in sides.items()
    )
    skewed_keys = checkpoint_to_scratch(
        slices.groupBy("minhash").agg(*block_counts).where(greatest(*sides) > 1)
    )
    tiles = slices.join(skewed_keys, "minhash", "left")
    for name, side in sides.items():
        n_blocks = greatest(name, lit(1))
        salt = array(pmod(xxhash64("row_key"), n_blocks))
        all_salts = sequence(lit(0), n_blocks - 1)
        tiles = tiles.withColumn(name, explode(when(side, salt).otherwise(all_salts)))

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            probe_rows, source_rows, starts, ends = (
                np.array([*_compare_in_tiles(batch, search)], np.int64).reshape(-1, 4).T
            )
            keys = batch["row_key"]
            yield pa.record_batch(
                {
                    "row_key": keys.take(probe_rows),
                    "source": keys.take(source_rows),
                    "start": starts,
                    "end": ends,
                }
            )

    key_type = "struct<doc_id: bigint, text_hash: bigint>"
    return (
        tiles.withColumn("tile", xxhash64("minhash", *sides))
        .join(tokens, "row_key")
        .withColumn("tokens", window_tokens)
        .select(
            "tile",
            col("row_key").cast(key_type),
            "tokens",
            "first",
            "gap_start",
            "gap_end",
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "row_key")
        .mapInArrow(
            compare_tiles,
            f"row_key {key_type}, source {key_type}, start bigint, end bigint",
        )
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by ``tile`` into small batches without splitting a tile across batches."""
    pending = []
    for batch in batches:
        for chunk in chunk_slices(pc.binary_length(batch["tokens"]).to_numpy()):
            rows = batch[chunk]
            tiles = rows["tile"].to_numpy()
            last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
            if last_tile_start or (
                pending and pending[-1]["tile"][0].as_py() != tiles[0]
            ):
                yield pa.concat_batches([*pending, rows[:last_tile_start]])
                pending = []
            pending.append(rows[last_tile_start:])
    if pending:
        yield pa.concat_batches(pending)


def _compare_in_tiles(
    slices: pa.RecordBatch, search: PassageDedupConfig
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the probe row, source row, start and end of each duplicate passage that overlaps a gap.

    Rows must be sorted by tile and document. Matching against the union of a tile's earlier sources gives an upper
    bound on what any single source can match. A probe is therefore compared with individual sources only if that
    bound overlaps its gap, and only until the bound is reached.
    """
    tokens = Ragged.of_bytes(slices["tokens"].to_pylist(), np.uint32)
    doc_ids = slices["row_key"].field("doc_id").to_numpy()
    token_rows = tokens.owners()
    width = search.min_tokens
    first, gap_start, gap_end = (
        slices[name].fill_null(0).to_numpy()
        for name in ("first", "gap_start", "gap_end")
    )
    is_source = slices["gap_start"].is_null().to_numpy(zero_copy_only=False)[token_rows]
    if len(token_rows) < width or not is_source.any():
        return
    keys = (
        np.unique_inverse(slices["tile"].to_numpy()).inverse_indices[token_rows] << 32
        | tokens.values
    )
    sorted_idx = np.flatnonzero(is_source)[np.argsort(keys[is_source], stable=True)]
    source_keys = keys[sorted_idx]
    source_rows = token_rows[sorted_idx]
    source_tokens = np.sort((token_rows << 32 | tokens.values)[is_source])

    match_idx = np.searchsorted(source_keys, keys) % len(source_keys)
    is_matched = (
        ~is_source
        & (source_keys[match_idx] == keys)
        & (doc_ids[source_rows[match_idx]] < doc_ids[token_rows])
    )
    positions = concat_ranges(first, tokens.sizes)
    is_in_gap = (positions + search.shingle_words > gap_start[token_rows]) & (
        positions < gap_end[token_rows]
    )
    is_candidate = (
        is_matched
        & is_in_gap
        & _coverage_mask(_moving_sums(is_matched, width) >= search.min_common, width)
    )

    for row in np.unique(token_rows[is_candidate]):
        probe_slice = slice(*tokens.offsets[row : row + 2])
        remaining = set()
        for start, end in zip(
            *_passage_bounds(is_matched[probe_slice], search), strict=True
        ):
            remaining.update(
                range(
                    max(first[row] + start, gap_start[row]),
                    min(first[row] + end, gap_end[row]),
                )
            )
        if not remaining:
            continue
        key_starts = np.unique(match_idx[probe_slice][is_candidate[probe_slice]])
        sources = np.unique(
            source_rows[
                concat_ranges(
                    key_starts,
                    np.searchsorted(source_keys, source_keys[key_starts], "right")
                    - key_starts,
                )
            ]
        )
        sources = sources[doc_ids[sources] < doc_ids[row]]
        for source, is_shared in _overlapping_sources(
            tokens.values[probe_slice], sources, source_tokens, search
        ):
            for start, end in (
                first[row] + np.stack(_passage_bounds(is_shared, search), axis=1)
            ).tolist():
                if not remaining.isdisjoint(range(start, end)):
                    remaining.difference_update(range(start, end))
                    yield row, source, start, end
            if not remaining:
                break


def _overlapping_sources(
    tokens: np.ndarray,
    sources: np.ndarray,
    source_tokens: np.ndarray,
    search: PassageDedupConfig,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each source that contains at least ``min_common`` of ``tokens``, with a mask of the shared tokens.

    Within a chunk, sources are deduplicated by mask and ordered by descending overlap.
    """
    for chunk in chunk_slices(np.full(len(sources), tokens.nbytes)):
        is_shared = _isin_sorted(sources[chunk, None] << 32 | tokens, source_tokens)
        packed = np.packbits(is_shared, axis=1)
        distinct_idx = np.sort(
            np.unique(packed.view(f"V{packed.shape[1]}"), return_index=True)[1]
        )
        counts = is_shared[distinct_idx].sum(axis=1)
        for idx in distinct_idx[
            np.argsort(-counts, stable=True)[
                : np.count_nonzero(counts >= search.min_common)
            ]
        ]:
            yield sources[chunk][idx], is_shared[idx]


def _compare_slices(
    search: PassageDedupConfig, own: bytes, source: bytes, first: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the verified passages, as word offsets in the document."""
    tokens = np.frombuffer(own, np.uint32)
    source_tokens = np.sort(np.frombuffer(source, np.uint32))
    if len(tokens) < search.min_tokens or not len(source_tokens):
        return (np.empty(0, np.int64),) * 2
    starts, ends = _passage_bounds(_isin_sorted(tokens, source_tokens), search)
    return first + starts, first + ends


def _passage_bounds(
    is_matched: np.ndarray, search: PassageDedupConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end word offsets of the passages in a slice, given a mask of its matched tokens."""
    width = search.min_tokens
    min_common = search.min_common
    is_similar = _moving_sums(is_matched, width) >= min_common
    if not is_similar.any():
        return (np.empty(0, np.int64),) * 2
    is_repeated = _coverage_mask(
        _coverage_mask(is_similar, width) & is_matched, search.shingle_words
    )
    # Merge across short gaps, so the few changed words inside a near duplicate are removed with it.
    repeated = np.flatnonzero(is_repeated)
    breaks = np.flatnonzero(
        np.diff(repeated, prepend=-width, append=len(is_repeated) + width)
        > width - min_common + 1
    )
    starts = repeated[breaks[:-1]]
    ends = repeated[breaks[1:] - 1] + 1
    return (
        starts[ends - starts >= search.min_words],
        ends[ends - starts >= search.min_words],
    )


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values[np.searchsorted(sorted_values, values) % len(sorted_values)]
        == values
    )


def _moving_sums(values: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = np.cumulative_sum(values, include_initial=True)
    return prefix_sums[width:] - prefix_sums[:-width]


def _coverage_mask(is_start: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the positions covered by spans of length ``width`` that begin wherever ``is_start`` is set."""
    padding = np.zeros(width - 1, bool)
    return _moving_sums(np.concatenate([padding, is_start, padding]), width) > 0


def _to_struct_lists(**fields: tuple[np.ndarray, ...]) -> pa.Array:
    """Build an Arrow list-of-structs array from each field's per-row arrays."""
    structs = pa.StructArray.from_arrays(
        [np.concatenate(rows) for rows in fields.values()], list(fields)
    )
    sizes = [len(row) for row in next(iter(fields.values()))]
    return pa.ListArray.from_arrays(
        pa.array(np.cumsum([0, *sizes]), pa.int32()), structs
    )


def _merge_passages(passages: Column) -> Column:
    """Sort ``passages`` and merge overlapping intervals."""

    def merge_interval(acc: Column, passage: Column) -> Column:
        previous = try_element_at(acc, lit(-1))
        merged = previous.withField("end", greatest(previous["end"], passage["end"]))
        with_merged = array_append(F.slice(acc, 1, size(acc) - 1), merged)
        return when(passage["start"] < previous["end"], with_merged).otherwise(
            array_append(acc, passage)
        )

    return aggregate(sort_array(passages), array().cast(_PASSAGES), merge_interval)


def _strip_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
    """Remove each text's passages and their trailing whitespace; return the removed word count and remaining text."""
    has_passages = pc.greater(passages.value_lengths(), 0)
    removed_counts = np.zeros(len(texts), np.int64)
    stripped_texts = []
    for row in np.flatnonzero(has_passages.to_numpy(zero_copy_only=False)):
        text = texts[row].as_py()
        word_starts = [*(word.start() for word in _WORD.finditer(text)), len(text)]
        segments, cursor = [text[: word_starts[0]]], 0
        for passage in passages[row].as_py():
            start = max(passage["start"], cursor)
            end = max(passage["end"], cursor)
            segments.append(text[word_starts[cursor] : word_starts[start]])
            removed_counts[row] += end - start
            cursor = end
        stripped_texts.append("".join(segments) + text[word_starts[cursor] :])
    deduplicated = pc.replace_with_mask(
        texts, has_passages, pa.array(stripped_texts, texts.type)
    )
    return pa.StructArray.from_arrays(
        [removed_counts, deduplicated], ["n_repeated_words", "deduplicated_text"]
    )
