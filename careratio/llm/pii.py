"""PII detection and redaction for full documents.

Regex patterns detect fixed-format PII. A skip-chain conditional random field (CRF) labels every
token to add names, addresses, obfuscated emails, secrets and personal identifiers. No shuffle is
needed. Null text is treated as empty and has no spans. Duplicate rows are processed independently.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careratio.llm.pii_examples import generate_synthetic_examples
from careratio.llm.pii_patterns import Span, find_pattern_spans
from careratio.llm.pii_tagger import Tagger
from careratio.llm.texts import decoded, map_minibatches

TRAINING_EXAMPLES = 1000


@cache
def default_tagger() -> Tagger:
    """Return a tagger trained on synthetic data. Train on your own data for better accuracy."""
    return Tagger(generate_synthetic_examples(TRAINING_EXAMPLES))


def detect_spans(texts: list[str], tagger: Tagger) -> Iterator[list[Span]]:
    """Yield each text's pattern spans plus tagger spans not contained in one, sorted by start."""
    for text, tagger_spans in zip(texts, tagger.tag(texts)):
        pattern_spans = sorted(find_pattern_spans(text), key=lambda span: span.start)
        starts = [span.start for span in pattern_spans]
        max_ends = list(
            accumulate((span.end for span in pattern_spans), max, initial=0)
        )
        extra_spans = [
            span
            for span in tagger_spans
            if max_ends[bisect_left(starts, span.start + 1)] < span.end
        ]
        yield sorted(pattern_spans + extra_spans, key=lambda span: span.start)


def masked(text: str, spans: list[Span]) -> str:
    """Replace each span with a placeholder such as `[EMAIL]`, merging overlapping spans."""
    parts, offset = [], 0
    for span in spans:
        if span.start >= offset:
            parts += [text[offset : span.start], f"[{span.kind.upper()}]"]
        offset = max(offset, span.end)
    return "".join(parts) + text[offset:]


def detect_pii(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Return `doc_id` and `spans` per row, as (`kind`, `start`, `end`) with code point offsets."""
    tagger = tagger or default_tagger()
    spans = map_minibatches(
        lambda batch: detect_spans(list(map(decoded, batch)), tagger),
        "text",
        "array<struct<kind: string, start: long, end: long>>",
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Mask PII in the `text` column, preserving all rows and null values."""
    tagger = tagger or default_tagger()

    def redact_batch(batch: list[bytes]) -> Iterator[str]:
        texts = list(map(decoded, batch))
        return map(masked, texts, detect_spans(texts, tagger))

    return docs.withColumn(
        "text",
        F.when(F.isnotnull("text"), map_minibatches(redact_batch, "text", "string")),
    )
