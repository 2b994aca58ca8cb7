"""Heuristic quality rules, run as a short-circuit cascade.

A document is rejected by the first rule it fails, so rule order affects cost but never whether the
document passes. Every rule is first profiled on a sample. Rules are then ordered greedily by
rejections per second on the documents that pass the earlier rules.

Words are delimited by ASCII whitespace. Null text is treated as empty and rejected as too short.
Duplicate rows and rows with a null ID are evaluated independently.
"""

import string
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from time import perf_counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careratio.llm.texts import decoded, map_texts

SAMPLE_ROWS = 1000
REPEAT_WINDOW = 5

_SYMBOLS = b"#*$%&|<>"
_UPPER = string.ascii_uppercase.encode()
_LOWER = string.ascii_lowercase.encode()
_NOT_LETTERS = (string.digits + string.punctuation).encode()
_BULLETS = tuple(marker.encode() for marker in ("- ", "* ", "•", "‣", "◦"))
_ELLIPSES = (b"...", "…".encode())


class TextMetrics:
    """Text metrics for one document, computed lazily on first access."""

    def __init__(self, data: bytes):
        self.data = data
        self.words = data.split()
        self.n_words = len(self.words)

    def count(self, characters: bytes) -> int:
        """Count occurrences of the given ASCII characters."""
        return len(self.data) - len(self.data.translate(None, characters))

    @cached_property
    def word_chars(self) -> int:
        """Number of code points, excluding ASCII whitespace."""
        return len(decoded(self.data)) - self.count(string.whitespace.encode())

    @cached_property
    def n_symbols(self) -> int:
        """Number of symbols that are more typical of markup and code than of prose."""
        return self.count(_SYMBOLS)

    @cached_property
    def lines(self) -> list[bytes]:
        """Non-blank lines."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by a repeated n-gram, including its first occurrence."""
        ngrams = list(zip(*(self.words[shift:] for shift in range(REPEAT_WINDOW))))
        counts = Counter(ngrams)
        if len(counts) == len(ngrams):
            return 0
        is_repeated = np.fromiter(map(counts.get, ngrams), np.int64, len(ngrams)) > 1
        return int(np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW))))

    def line_share(self, predicate: Callable[[bytes], bool]) -> float:
        """Return the fraction of matching lines, dividing by at least 10 as few lines are noisy."""
        return sum(predicate(line.strip()) for line in self.lines) / max(
            len(self.lines), 10
        )


@dataclass(frozen=True)
class QualityRule:
    """A named predicate that returns True for documents to reject."""

    name: str
    rejects: Callable[[TextMetrics], bool]


def _has_excess_duplicate_lines(text: TextMetrics) -> bool:
    return sum(map(len, set(text.lines))) < 0.7 * sum(map(len, text.lines))


def _has_dominant_word(text: TextMetrics) -> bool:
    return max(Counter(text.words).values(), default=0) > max(0.3 * text.n_words, 10)


def _is_mostly_uppercase(text: TextMetrics) -> bool:
    n_uppercase = text.count(_UPPER)
    return n_uppercase > 2 * text.count(_LOWER) and n_uppercase > 0.3 * text.word_chars


BASE_RULES = (
    QualityRule("too_short", lambda text: text.n_words < 10),
    QualityRule(
        "repeated_phrases", lambda text: 100 * text.n_repeat_words > 20 * text.n_words
    ),
)

STYLE_RULES = (
    QualityRule("symbols", lambda text: text.n_symbols > 0.3 * text.n_words),
    QualityRule("shouting", _is_mostly_uppercase),
    QualityRule(
        "exclamations", lambda text: text.data.count(b"!") > 0.5 * text.n_words
    ),
    QualityRule(
        "few_letters",
        lambda text: text.count(_NOT_LETTERS) > max(0.6 * text.word_chars, 100),
    ),
    QualityRule(
        "word_length",
        lambda text: not 2 * text.n_words <= text.word_chars <= 20 * text.n_words,
    ),
    QualityRule("repeated_lines", _has_excess_duplicate_lines),
    QualityRule("dominant_word", _has_dominant_word),
    QualityRule(
        "bullets",
        lambda text: text.line_share(lambda line: line.startswith(_BULLETS)) > 0.9,
    ),
    QualityRule(
        "teasers",
        lambda text: text.line_share(lambda line: line.endswith(_ELLIPSES)) > 0.5,
    ),
)

_METRIC_NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def blocklist_rule(words: Collection[str], max_matches: int = 1) -> QualityRule:
    """Build a rule allowing at most `max_matches` uses of blocked words, ignoring ASCII case."""
    blocklist = {word.encode().lower() for word in words}

    def exceeds_limit(text: TextMetrics) -> bool:
        return (
            sum(word.strip(_NOT_LETTERS).lower() in blocklist for word in text.words)
            > max_matches
        )

    return QualityRule("blocklist", exceeds_limit)


@dataclass(frozen=True)
class RuleProfile:
    """Document count and total seconds per rule for sampled documents with the same results."""

    rejected: Sequence[bool]
    documents: int
    seconds: Sequence[float]


def profile_rules(
    docs: DataFrame, rules: Sequence[QualityRule], sample_rows: int
) -> list[RuleProfile]:
    """Run and time every rule on about `sample_rows` documents sampled from the whole table."""

    def profile_document(data: bytes) -> tuple[list[bool], list[float]]:
        rejected, seconds = [], []
        for rule in rules:
            # Use a fresh instance so metrics cached by one rule don't skew another rule's timing.
            text = TextMetrics(data)
            start = perf_counter()
            rejected.append(bool(rule.rejects(text)))
            seconds.append(perf_counter() - start)
        return rejected, seconds

    sample_df = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    outcome = map_texts(
        profile_document, "text", "rejected array<boolean>, seconds array<double>"
    )
    total_seconds = F.array(
        *(F.sum(F.col("outcome.seconds")[i]) for i in range(len(rules)))
    )
    groups = sample_df.select(outcome.alias("outcome")).groupBy("outcome.rejected")
    return [
        RuleProfile(*row) for row in groups.agg(F.count("*"), total_seconds).collect()
    ]


def order_rules(
    rules: Sequence[QualityRule], profiles: Sequence[RuleProfile], settled: int = 0
) -> list[QualityRule]:
    """Order rules greedily by rejections per second on documents that pass the earlier rules.

    The first `settled` rules keep their positions. Rules that reject nothing run cheapest first.
    """

    def rejections_per_second(index: int) -> float:
        rejections = sum(
            profile.documents for profile in profiles if profile.rejected[index]
        )
        return (rejections + 0.01) / (
            sum(profile.seconds[index] for profile in profiles) + 1e-9
        )

    remaining, cascade = list(range(len(rules))), []
    while remaining:
        next_index = (
            remaining[0]
            if len(cascade) < settled
            else max(remaining, key=rejections_per_second)
        )
        remaining.remove(next_index)
        cascade.append(rules[next_index])
        profiles = [profile for profile in profiles if not profile.rejected[next_index]]
    return cascade


def first_failed_rule(cascade: Sequence[QualityRule], text: TextMetrics) -> str | None:
    """Return the name of the first rule that rejects the text, or None. Later rules are skipped."""
    return next((rule.name for rule in cascade if rule.rejects(text)), None)


def evaluate_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = STYLE_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return `doc_id`, five text metrics, `base_failed`, `kept` and `rejected_by` for each row.

    Base rules run first because their metrics are reported anyway. If a document fails several
    other rules, the one reported in `rejected_by` depends on the profiled timings.
    """
    all_rules = (*BASE_RULES, *rules)
    cascade = order_rules(
        all_rules, profile_rules(docs, all_rules, sample_rows), settled=len(BASE_RULES)
    )

    def evaluate_document(data: bytes) -> tuple:
        text = TextMetrics(data)
        rejected_by = first_failed_rule(cascade, text)
        base_failed = first_failed_rule(BASE_RULES, text) is not None
        metrics = (getattr(text, name) for name in _METRIC_NAMES)
        return *metrics, base_failed, rejected_by is None, rejected_by

    fields = [f"{name} long" for name in _METRIC_NAMES]
    schema = ", ".join(
        [*fields, "base_failed boolean, kept boolean, rejected_by string"]
    )
    reports_df = docs.select(
        "doc_id", map_texts(evaluate_document, "text", schema).alias("report")
    )
    return reports_df.select("doc_id", "report.*")


def filter_passing(
    docs: DataFrame,
    rules: Sequence[QualityRule] = STYLE_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that pass `evaluate_rules`, unchanged. Here base rules are reordered too."""
    all_rules = (*BASE_RULES, *rules)
    cascade = order_rules(all_rules, profile_rules(docs, all_rules, sample_rows))
    return docs.filter(
        map_texts(
            lambda data: first_failed_rule(cascade, TextMetrics(data)) is None,
            "text",
            "boolean",
        )
    )
