"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import re
from collections import Counter
from dataclasses import replace
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from careratio.llm import pii, queries, skip_chain
from careratio.llm.pii_examples import generate_synthetic_examples
from careratio.llm.pii_patterns import Span, find_pattern_spans
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_match(kind, matched_text):
    digits = [int(digit) for digit in re.findall("[0-9]", matched_text)]
    luhn_sum = sum(
        sum(map(int, str(digit * (1 + i % 2)))) for i, digit in enumerate(digits[::-1])
    )
    if kind == "ip":
        return max(map(int, matched_text.split("."))) <= 255
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid_match(kind, match[0])
    ]


def mask_text(text):
    return pii.masked(text, *pii.detect_spans([text], pii.default_tagger()))


FRAGMENTS = (
    "a _ @ . - + ( ) 0 1 255 256 007 é ٣ x.y 1.2.3 4111111111111111 +1555".split()
    + [" "]
)


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_long_runs_are_scanned_in_linear_time():
    assert (
        find_pattern_spans(
            "a" * 10**6 + "@ " + "1" * 10**6 + " " + "9" * 9000 + ".1.1.1"
        )
        == []
    )


def test_very_long_tokens_are_tagged_in_linear_time():
    texts = [fragment * 100_000 for fragment in ("a.", "ab:", "O'Ab-", "A")]
    assert len(pii.default_tagger().tag(texts)) == len(texts)


def test_query_counts_and_hashes_pattern_spans(spark, run_query):
    rows = [
        (
            1,
            "😀 a@b.c_d@e.f at 10.0.0.255, not 10.0.0.256; +1 (202) 555-0100; 4111 1111 1111 1111",
        ),
        (2, "1.2.3.4@example.com +3056 9309 0259 04 and 4111111111111112"),
        (3, prose("tail", 30_000) + " last@example.org"),
        *make_edge_case_rows(),
    ]
    actual = run_query(
        queries.personal_data, documents=documents(spark, rows)
    ).collect()
    expected = Counter()
    for doc_id, text in rows:
        spans = sorted(reference_spans(text or ""), key=lambda span: span[1])
        serialized = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        expected[
            doc_id, *counts, sha256(",".join(serialized).encode()).hexdigest()
        ] += 1
        assert all(
            set(serialized) <= set(row.spans.split(","))
            for row in actual
            if row[0] == doc_id
        )
    assert Counter(row[:6] for row in actual) == expected


def test_context_cue_propagates_to_distant_and_similar_mentions():
    uncued_text = f"{prose(1, 3000)}. We thanked Okonkwo for it. {prose(2, 3000)} and then OKONKWO left."
    assert mask_text(uncued_text) == uncued_text
    assert mask_text(f"We met Dr. Okonkwo there. {uncued_text}").count("[NAME]") == 3


@pytest.mark.parametrize(
    ("cue", "mention", "placeholder"),
    [
        ("Write to ada.rahimi@example.org.", "Rahimi", "[NAME]"),
        ("SSN 000-12-3456.", "000123456", "[ID]"),
    ],
)
def test_masks_variant_mentions_of_email_name_or_labeled_id(cue, mention, placeholder):
    uncued_text = f"{prose(1, 500)}. We asked for {mention} in vain."
    assert mask_text(uncued_text) == uncued_text
    assert mask_text(f"{cue} {uncued_text}").endswith(
        uncued_text.replace(mention, placeholder)
    )


def test_documents_in_a_batch_are_tagged_independently():
    texts = [
        "We met Dr. Okonkwo",
        "Okonkwo left. We thanked Dr.",
        "Okonkwo",
        "",
        "John Okonkwo",
    ]
    tagger = pii.default_tagger()
    assert tagger.tag(texts) == [tagger.tag([text])[0] for text in texts]
    assert [len(spans) for spans in tagger.tag(texts)] == [1, 0, 0, 0, 1]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Ask Maria Lindqvist, who lives at 42 Elm Street.",
            "Ask [NAME], who lives at [ADDRESS].",
        ),
        ("Her SSN is 000-12-3456, call 202-555-0143.", "Her SSN is [ID], call [TEL]."),
        (f'Set token = "{"0a1b" * 10}" first.', 'Set token = "[SECRET]" first.'),
        ("Dial +1 202-555-0143 now.", "Dial [PHONE] now."),
        (
            "Mr. O'Brien met Ms. McDonald. O'Brien left.",
            "Mr. [NAME] met Ms. [NAME]. [NAME] left.",
        ),
        (
            "Yesterday Dr. Okafor saw the patient.",
            "Yesterday Dr. [NAME] saw the patient.",
        ),
        (
            "John F. Varga spoke, and then Varga left.",
            "[NAME] spoke, and then [NAME] left.",
        ),
        ("Ring (202) 555-0134. Born on 12/03/1985.", "Ring [TEL]. Born on [ID]."),
        ("Her file says DOB:12/03/1985.", "Her file says DOB:[ID]."),
        ("Pay to DE00 1234 5678 9012 3456 78, please.", "Pay to [ID], please."),
        (
            "The host 2001:db8::8a2e:370:7334 has 00:1A:2B:3C:4D:5E.",
            "The host [ID] has [ID].",
        ),
        ("Ship it to 12B Elm Road, by air.", "Ship it to [ADDRESS], by air."),
        ("Contact bob [at] example [dot] com.", "Contact [MAILBOX]."),
        ("St. Louis and San Antonio played at 10:30:15 on 12/03/1985.", None),
        (f"It went {'at ' * 30}and {'A ' * 30}and {'Te ' * 30}on.", None),
        (f"See commit {'0a1b' * 10} of version 3.5 from 2020-01-02.", None),
        (
            "The United Nations met in Paris. Paris is old, and Paris is large. " * 9,
            None,
        ),
    ],
)
def test_masking(text, expected):
    assert mask_text(text) == (expected or text)


def test_overlapping_spans_are_fully_masked():
    assert (
        pii.masked("0123456789", [Span("a", 1, 4), Span("b", 2, 8), Span("c", 3, 5)])
        == "0[A]89"
    )


def test_held_out_examples_are_tagged_and_plain_prose_is_not():
    texts, expected = zip(*generate_synthetic_examples(300, seed=99))
    actual = pii.default_tagger().tag(texts)
    true_positives = sum(
        len(set(predicted) & set(gold)) for predicted, gold in zip(actual, expected)
    )
    assert true_positives > 0.97 * max(sum(map(len, actual)), sum(map(len, expected)))
    assert not any(pii.default_tagger().tag([prose(seed, 400) for seed in range(200)]))


@pytest.mark.parametrize(("edges", "tolerance"), [([], 1e-5), ([(3, 6), (6, 8)], 0.03)])
def test_marginals_match_brute_force_enumeration(edges, tolerance):
    rng = np.random.default_rng(3)
    shapes = ((7, 4, 2), (2, 2), (2, 2))
    crf = skip_chain.SkipChain(
        *(rng.normal(0, 0.4, shape).astype("f") for shape in shapes)
    )
    crf = replace(crf, skip=crf.skip + 1.5 * np.eye(2, dtype="f"))
    boundary = np.array([True] * 3 + [False] * 6 + [True] * 3)
    endpoints = np.array(edges, int).reshape(-1, 2).T
    graph = skip_chain.Graph(rng.integers(0, 4, (1, 12)), boundary, *endpoints)

    labellings = np.pad(list(product((0, 1), repeat=6)), ((0, 0), (3, 3)))
    scores = sum(
        crf.emission[i][features, labellings].sum(1) for i, features in graph.context()
    )
    scores += crf.transition[labellings[:, :-1], labellings[:, 1:]].sum(1)
    scores += crf.skip[labellings[:, endpoints[0]], labellings[:, endpoints[1]]].sum(1)
    exact_marginals = np.average(labellings, axis=0, weights=np.exp(scores))
    assert np.abs(crf.infer(graph).tokens[1] - exact_marginals).max() < tolerance


def test_redaction_changes_only_texts_with_pii(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "Write to a@example.com."), *make_edge_case_rows()])
    )
    expected_df = docs.replace("Write to a@example.com.", "Write to [EMAIL].", ["text"])
    assert Counter(pii.redact(docs).collect()) == Counter(expected_df.collect())
