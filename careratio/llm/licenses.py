"""Detect licence notices in documents using n-gram matching and diagonal voting.

Each word trigram in a document is hashed and joined to the template trigrams on that hash. A match
votes for a *diagonal*: its position in the document minus its position in the template. All matches
of an unmodified notice fall on one diagonal, while inserted or deleted words shift later matches to
a nearby one. Nearby diagonals are merged into a span, which is then verified: hash collisions are
ignored, and the remaining matches must cover enough of the template.

Only matches are shuffled, never document text. A word is a sequence of digits, letters and
non-ASCII characters, with A to Z lower-cased. Word positions are zero-based.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careratio.llm.frames import materialize_parquet
from careratio.llm.license_templates import TEMPLATES, LicenseTemplate
from careratio.operators.joins import join_lookup
from careratio.operators.sizing import measure_size
from careratio.sources.literals import create_local_dataframe

NGRAM_SIZE = 3
MIN_COVERAGE = 0.7
MAX_SHIFT = 8

# Templates with fewer words than this must match exactly.
MIN_FUZZY_MATCH_WORDS = 10

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_CHUNK_WORDS = 256

_TEMPLATE_NGRAM_SCHEMA = {
    "gram": "string",
    "template": "int",
    "label": "string",
    "exact": "boolean",
    "template_words": "int",
    "template_place": "int",
}


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
    max_shift: int = MAX_SHIFT,
) -> DataFrame:
    """Return `doc_id`, `n_words` and the licence `spans`, sorted by position, for each input row.

    Each span has `first_word` and `last_word`, the template's `label` and `exact` flag, and a
    `score` giving the fraction of the template covered. Every occurrence of an exact template is
    reported. Other spans are dropped if nested in another span; for identical ranges, the higher
    score is kept. Null text is treated as empty. Duplicate rows and rows with a null id are scanned
    independently.
    """
    matches = materialize_parquet(
        _match_ngrams(docs, _build_template_ngrams(docs.sparkSession, templates)),
        "license-hits",
    )
    spans = _verify_spans(
        matches.filter("template IS NOT NULL"), min_coverage, max_shift
    )
    span = F.struct("first_word", "last_word", "label", "exact", "score")
    spans_by_row = (
        _drop_nested_spans(spans)
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    doc_rows = matches.filter("place = 0").select("row", "doc_id", "n_words").distinct()
    return doc_rows.join(spans_by_row, "row", "left").select(
        "doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans")
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    rows = []
    for template_id, (label, text, exact) in enumerate(templates):
        words = re.findall(_WORD, text.translate(_LOWER_CASE))
        if len(words) < NGRAM_SIZE:
            raise ValueError(
                f"A template for {label} has fewer than {NGRAM_SIZE} words"
            )
        for position in range(len(words) - NGRAM_SIZE + 1):
            ngram = " ".join(words[position : position + NGRAM_SIZE])
            rows.append((ngram, template_id, label, exact, len(words), position))
    return create_local_dataframe(spark, rows, _TEMPLATE_NGRAM_SCHEMA).withColumn(
        "hash", F.xxhash64("gram")
    )


def _match_ngrams(docs: DataFrame, template_ngrams: DataFrame) -> DataFrame:
    """Return the document n-grams whose hash matches a template n-gram.

    Position 0 is always kept so that every input row appears in the result.
    """
    lowercase_text = F.translate(
        F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    # One task writes a row and all its matches, so the generated id is safe under task retries.
    tokenized = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.regexp_extract_all(lowercase_text, F.lit(_WORD), 0).alias("words"),
    )
    # Split into overlapping chunks to avoid copying a long document's full word array to each of
    # its n-grams.
    chunks = tokenized.selectExpr(
        "row",
        "doc_id",
        "bigint(size(words)) AS n_words",
        f"""posexplode(transform(
            sequence(1, greatest(size(words), 1), {_CHUNK_WORDS}),
            first -> slice(words, first, {_CHUNK_WORDS + NGRAM_SIZE - 1})
        )) AS (stretch, words)""",
    )
    ngram_starts = F.sequence(
        F.lit(0), F.greatest(F.size("words") - NGRAM_SIZE, F.lit(0))
    )
    ngram_text = F.concat_ws(
        " ", *(F.get("words", F.col("step") + offset) for offset in range(NGRAM_SIZE))
    )
    doc_ngrams = chunks.withColumn("step", F.explode(ngram_starts)).select(
        "row",
        "doc_id",
        "n_words",
        F.expr(f"stretch * {_CHUNK_WORDS}L + step AS place"),
        ngram_text.alias("seen"),
    )
    joined = join_lookup(
        doc_ngrams.withColumn("hash", F.xxhash64("seen")),
        measure_size(template_ngrams),
        ["hash"],
    )
    matches = joined.filter("template IS NOT NULL OR place = 0")
    return matches.withColumn("confirmed", F.expr("seen = gram")).drop(
        "hash", "seen", "gram"
    )


def _verify_spans(matches: DataFrame, min_coverage: float, max_shift: int) -> DataFrame:
    group_cols = ["row", "template", "label", "exact", "template_words"]
    allows_fuzzy = ~F.col("exact") & (F.col("template_words") >= MIN_FUZZY_MATCH_WORDS)
    votes = (
        matches.repartition("row")
        .groupBy(*group_cols, F.expr("place - template_place AS diagonal"))
        .agg(
            F.min("place").alias("first_word"),
            (F.max("place") + NGRAM_SIZE - 1).alias("last_word"),
            F.collect_list(F.when(F.col("confirmed"), F.col("template_place"))).alias(
                "votes"
            ),
        )
    )
    window = Window.partitionBy("row", "template").orderBy("diagonal")
    in_same_band = allows_fuzzy & (
        F.col("diagonal") - F.lag("diagonal").over(window) <= max_shift
    )
    bands = votes.withColumn("opens", F.when(in_same_band, 0).otherwise(1))
    covered_words_sql = f"""size(array_distinct(flatten(transform(
        flatten(collect_set(votes)), place -> sequence(place, place + {NGRAM_SIZE - 1})
    ))))"""
    spans = (
        bands.withColumn("band", F.sum("opens").over(window))
        .groupBy(*group_cols, "band")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
            (F.expr(covered_words_sql) / F.col("template_words")).alias("score"),
        )
    )
    return spans.filter(
        F.col("score") >= F.when(allows_fuzzy, min_coverage).otherwise(1)
    )


def _drop_nested_spans(spans: DataFrame) -> DataFrame:
    """Drop non-exact spans nested in another span, to disambiguate licences that share wording."""
    sort_cols = [
        "first_word",
        F.desc("last_word"),
        F.desc("score"),
        F.desc("template_words"),
        "template",
    ]
    preceding_window = (
        Window.partitionBy("row")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_end = spans.withColumn(
        "reached", F.max("last_word").over(preceding_window)
    )
    return with_max_end.filter("exact OR reached IS NULL OR reached < last_word")
