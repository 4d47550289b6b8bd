"""Document quality scoring using weak supervision instead of hard filters.

Each rule is a labelling function that votes for a document, votes against it, or abstains. A label model estimates
each rule's class-conditional vote probabilities from agreement between rules across the corpus, without ground-truth
labels (Dawid and Skene 1979). A document's votes are combined into the posterior probability that it is good, so a
single noisy rule cannot reject it.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, struct, try_divide, when

from tillwise.llm.batches import (
    Ragged,
    dictionary_encode_tokens,
    make_struct_array,
    make_text_udf,
)
from tillwise.llm.rows import with_struct_fields

AGAINST, ABSTAIN, FOR = 0, 1, 2

# Votes are aggregated by pattern; this limit caps the number of distinct patterns at 3**12 = 531,441.
MAX_RULES = 12

# Additive smoothing keeps every vote's probability above zero in both classes, so no single vote is decisive.
_SMOOTHING = 1e-3

_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_repeat_words",
    "n_letter_words",
    "n_shouted_words",
    "n_plain_words",
    "n_top_word",
    "n_lines",
    "n_dup_lines",
    "n_closed_lines",
)
_PLAIN_WORD = r"""^[\p{Ps}\p{Pi}"'¿¡]?[\pL\pM\pN]+(?:[-'’.,:/][\pL\pM\pN]+)*[\p{Pe}\p{Pf}"']?[.,;:!?]?["”]?$"""
_SENTENCE_ENDS = ".!?\"'”»)。！？"


@dataclass(frozen=True)
class Rule:
    """Labelling function on ``count`` / ``per``: FOR within ``good``, ABSTAIN within ``tolerable``, else AGAINST."""

    name: str
    count: str
    per: str
    good: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self, signals: Column) -> Column:
        ratio = try_divide(signals[self.count], signals[self.per])
        return (
            when(ratio.between(*self.good), FOR)
            .when(ratio.between(*self.tolerable), ABSTAIN)
            .otherwise(AGAINST)
        )


RULES = (
    Rule("word_length", "word_chars", "n_words", good=(3.5, 7), tolerable=(3, 10)),
    Rule("symbols", "n_symbols", "n_words", good=(0, 0.02), tolerable=(0, 0.1)),
    Rule(
        "words_with_letters",
        "n_letter_words",
        "n_words",
        good=(0.9, 1),
        tolerable=(0.8, 1),
    ),
    Rule("plain_words", "n_plain_words", "n_words", good=(0.85, 1), tolerable=(0.7, 1)),
    Rule("shouting", "n_shouted_words", "n_words", good=(0, 0.1), tolerable=(0, 0.4)),
    Rule("commonest_word", "n_top_word", "n_words", good=(0, 0.15), tolerable=(0, 0.3)),
    Rule(
        "repeated_phrases",
        "n_repeat_words",
        "n_words",
        good=(0, 0.3),
        tolerable=(0, 0.5),
    ),
    Rule("repeated_lines", "n_dup_lines", "n_lines", good=(0, 0.2), tolerable=(0, 0.4)),
    Rule(
        "closed_lines", "n_closed_lines", "n_lines", good=(0.6, 1), tolerable=(0.2, 1)
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model with class prior ``good_share`` and P(vote | class) in ``vote_rates[is_good, rule, vote]``."""

    rules: tuple[Rule, ...]
    good_share: float
    vote_rates: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, rules: Sequence[Rule] = RULES, max_iter: int = 200
    ) -> "LabelModel":
        """Count the vote patterns of all documents in Spark, and run expectation-maximisation on those counts."""
        if len(rules) > MAX_RULES:
            raise ValueError(f"A label model takes at most {MAX_RULES} rules.")
        signals = docs.select(text_signals("text").alias("signals"))
        rows = (
            signals.groupBy(
                *(rule.vote(col("signals")).alias(rule.name) for rule in rules)
            )
            .count()
            .collect()
        )
        pattern_counts = np.array(sorted(rows), np.int64).reshape(-1, len(rules) + 1)
        return cls.from_patterns(
            rules, pattern_counts[:, :-1], pattern_counts[:, -1], max_iter
        )

    @classmethod
    def from_patterns(
        cls,
        rules: Sequence[Rule],
        votes: np.ndarray,
        counts: np.ndarray,
        max_iter: int = 200,
    ) -> "LabelModel":
        """Fit the model to the vote patterns in ``votes``, weighted by ``counts``.

        Each class gets pseudo-counts worth 0.5% of the corpus: mostly FOR votes for the good class and mostly
        AGAINST votes for the bad class. Without this prior, a uniformly good or uniformly bad corpus would be split
        into two classes on insignificant differences.
        """
        weights = counts / max(counts.sum(), 1)
        one_hot_votes = np.eye(3)[votes]
        pseudo_counts = 0.005 * np.array([[[0.6, 0.2, 0.2]], [[0.02, 0.08, 0.9]]])
        p_good = ((votes == AGAINST).sum(axis=1) < 2).astype(float)
        for _ in range(max_iter):
            mass = (
                np.einsum(
                    "cp,prv->crv",
                    np.stack([1 - p_good, p_good]) * weights,
                    one_hot_votes,
                )
                + pseudo_counts
            )
            class_mass = mass.sum(axis=2, keepdims=True)
            rates = (mass / class_mass + _SMOOTHING) / (1 + 3 * _SMOOTHING)
            model = cls(
                tuple(rules),
                float(class_mass[1, 0, 0] / class_mass[:, 0, 0].sum()),
                rates,
            )
            log_odds = model.prior_log_odds() + np.einsum(
                "prv,rv->p", one_hot_votes, model.evidence()
            )
            prev_p_good = p_good
            p_good = 1 / (1 + np.exp(-log_odds))
            if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-9):
                break
        return model

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self) -> np.ndarray:
        """Return the log-likelihood ratio (good vs. bad) for each rule and vote."""
        return np.log(self.vote_rates[1] / self.vote_rates[0])

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        bad = self.vote_rates[0] * (1 - self.good_share)
        good = self.vote_rates[1] * self.good_share
        correct = good[:, FOR] + bad[:, AGAINST]
        incorrect = good[:, AGAINST] + bad[:, FOR]
        return {
            rule.name: float(accuracy)
            for rule, accuracy in zip(
                self.rules, correct / (correct + incorrect), strict=True
            )
        }

    def probability(self, signals: Column) -> Column:
        rule_weights = zip(self.rules, self.evidence().tolist(), strict=True)
        log_odds = sum(
            (lit(weights)[rule.vote(signals)] for rule, weights in rule_weights),
            lit(self.prior_log_odds()),
        )
        return 1 / (1 + exp(-log_odds))


def score_quality(
    docs: DataFrame,
    model: LabelModel | None = None,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add ``quality_signals``, ``quality_probability``, ``is_unusable`` and ``kept`` columns.

    If ``model`` is omitted, one is fitted to ``docs``. Regardless of the votes, a text is unusable if it has fewer
    than ``min_words`` words or more than ``max_repeat_percent`` of its words are in repeated trigrams. Other texts
    are kept if their probability is at least ``min_probability``. Null or empty text has zero counts and is unusable;
    see the package docs for other edge cases.
    """
    model = model or LabelModel.fit(docs)
    signals = col("quality_signals")
    n_words = signals["n_words"]
    probability = model.probability(signals)
    is_unusable = (n_words < min_words) | (
        100 * signals["n_repeat_words"] > max_repeat_percent * n_words
    )
    result = struct(
        probability.alias("quality_probability"),
        is_unusable.alias("is_unusable"),
        (~is_unusable & (probability >= min_probability)).alias("kept"),
    )
    return with_struct_fields(
        docs.withColumn("quality_signals", text_signals("text")), result
    )


def text_signals(text: Column | str) -> Column:
    """Return a struct of the counts used by the rules. Words are split on ASCII whitespace and lines on line feeds."""
    # Mark the UDF non-deterministic to block predicate pushdown on the result, which would evaluate it twice.
    return make_text_udf(
        _count_signals, ", ".join(f"{name} bigint" for name in _COUNTS)
    ).asNondeterministic()(text)


def _count_signals(texts: pa.Array) -> pa.Array:
    words, vocabulary = dictionary_encode_tokens(pc.ascii_split_whitespace(texts))
    lines, distinct_lines = dictionary_encode_tokens(pc.split_pattern(texts, "\n"))
    trimmed = pc.ascii_trim_whitespace(distinct_lines)
    lines = lines.where((pc.binary_length(trimmed).to_numpy() > 0)[lines.values])

    def sum_by_doc(tokens: Ragged, values_by_id: pa.Array) -> np.ndarray:
        return tokens.totals(values_by_id.to_numpy(zero_copy_only=False)[tokens.values])

    lengths = pc.utf8_length(vocabulary)
    return make_struct_array(
        n_words=words.sizes,
        word_chars=sum_by_doc(words, lengths),
        n_symbols=sum_by_doc(words, pc.count_substring_regex(vocabulary, "[#*$%&|<>]")),
        n_repeat_words=_words_in_repeated_phrases(words),
        n_letter_words=sum_by_doc(words, pc.match_substring_regex(vocabulary, r"\pL")),
        n_shouted_words=sum_by_doc(
            words, pc.and_(pc.utf8_is_upper(vocabulary), pc.greater(lengths, 1))
        ),
        n_plain_words=sum_by_doc(
            words, pc.match_substring_regex(vocabulary, _PLAIN_WORD)
        ),
        n_top_word=_max_word_frequency(words),
        n_lines=lines.sizes,
        n_dup_lines=lines.sizes - lines.distinct().sizes,
        n_closed_lines=sum_by_doc(
            lines,
            pc.is_in(
                pc.utf8_slice_codeunits(trimmed, -1), pa.array(list(_SENTENCE_ENDS))
            ),
        ),
    )


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode each distinct ``(first, second)`` pair as a dense integer id."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _max_word_frequency(words: Ragged) -> np.ndarray:
    doc_indices = words.owners()
    doc_word_ids = _factorize_pairs(doc_indices, words.values)
    max_counts = np.zeros(len(words.sizes), np.int64)
    np.maximum.at(max_counts, doc_indices, np.bincount(doc_word_ids)[doc_word_ids])
    return max_counts


def _words_in_repeated_phrases(words: Ragged) -> np.ndarray:
    """Count the words in each document that are covered by a trigram repeated within that document."""
    doc_indices, ids = words.owners(), words.values
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    trigrams = _factorize_pairs(
        _factorize_pairs(doc_indices[starts], ids[starts]),
        _factorize_pairs(ids[starts + 1], ids[starts + 2]),
    )
    repeated_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    is_covered = np.zeros(len(ids), bool)
    is_covered[repeated_starts[:, None] + np.arange(3)] = True
    return words.totals(is_covered)
