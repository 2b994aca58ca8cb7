"""Tests for license scanning, using a sliding-window reference and deliberately edited notices."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from careratio.llm import licenses, queries
from careratio.llm.license_templates import NOTICES, LicenseTemplate
from tests.llm.corpus import ascii_lower, documents, make_edge_case_rows, prose

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
ISC_NOTICE_WORDS = next(
    notice.text for notice in NOTICES if notice.label == "isc"
).split()


def reference_scan(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for phrase, label in zip(
            map(str.split, LICENSE_PHRASES), LICENSE_PHRASES.values()
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def collect_spans(spark, texts):
    rows = licenses.scan_licenses(documents(spark, enumerate(texts))).collect()
    return [row.spans for row in sorted(rows)]


def test_finds_exact_phrases_at_any_position(spark, run_query):
    texts = [
        "CC BY-NC cc_by_nc\nCc.bY/nC",
        "Released UNDER the\tMIT License; Apache License, Version 2.0",
        "under the mit licenses, under the mit the mit license, apache license version 20, cc by",
        "cc by nc, under the mİt license, éapache license version 2",
        *("w " * offset + "under the MIT license" for offset in range(250, 260)),
        prose("tail", 40_000) + " cc by nc",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1]), *make_edge_case_rows()]
    result = run_query(
        queries.license_labels, documents=documents(spark, rows)
    ).collect()
    assert Counter(row[:6] for row in result) == Counter(
        (i, *reference_scan(text)) for i, text in rows
    )
    assert all(
        row.labels == row.base_labels and row.score == bool(row.labels)
        for row in result
    )


def test_distinguishes_notices_with_similar_wording(spark):
    texts = [f"{prose(1, 9)} {notice.text} {prose(2, 9)}" for notice in NOTICES]
    for notice, spans in zip(NOTICES, collect_spans(spark, texts)):
        fuzzy_matches = [
            (span.label, span.first_word, span.score)
            for span in spans
            if not span.exact
        ]
        assert fuzzy_matches == [(notice.label, 9, 1.0)]


def test_merges_only_nearby_alignment_diagonals(spark):
    def make_edited_notice(n_inserted):
        return " ".join(
            [
                *ISC_NOTICE_WORDS[:12],
                *["extra"] * n_inserted,
                *ISC_NOTICE_WORDS[12:22],
                *ISC_NOTICE_WORDS[24:],
            ]
        )

    texts = [
        make_edited_notice(4),
        make_edited_notice(40),
        " ".join(ISC_NOTICE_WORDS[:15]),
        " ".join(ISC_NOTICE_WORDS * 2),
    ]
    small_gap, large_gap, truncated, repeated = collect_spans(spark, texts)
    assert [tuple(span) for span in small_gap] == [(0, 35, "isc", False, 32 / 34)]
    assert large_gap == truncated == []
    assert [(span.first_word, span.last_word) for span in repeated] == [
        (0, 33),
        (34, 67),
    ]


def test_verification_rejects_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", F.length)
    collision_spans, license_spans = collect_spans(spark, ["aa bb cc", "cc by nc"])
    assert collision_spans == [] and [span.label for span in license_spans] == [
        "cc-by-nc"
    ]


def test_rejects_template_shorter_than_one_ngram(spark):
    with pytest.raises(ValueError, match="fewer than 3"):
        licenses.scan_licenses(
            documents(spark, []), [LicenseTemplate("short", "public domain")]
        )
