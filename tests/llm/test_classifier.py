"""The quality classifier. Its bad examples are deliberately corrupted for the tests."""

from collections import Counter
from zlib import crc32

import numpy as np

from careratio.llm import classifier, queries
from careratio.llm.classifier import TrainingConfig
from careratio.sources.literals import create_local_dataframe
from tests.llm.corpus import documents, make_edge_case_rows, prose

LABEL_SCHEMA = {"doc_id": "bigint", "label": "int"}


def is_held_out(doc_id):
    return doc_id is not None and crc32(str(doc_id).encode()) % 5 == 0


def example(number):
    """Return (doc_id, text, quality). Three in nine are uppercase, symbol-heavy or repetitive."""
    text = prose(number, 40 + number % 50)
    corrupted = [
        text.upper(),
        text.replace(" ", " | "),
        "".join(f"{w} " * 9 for w in text.split()[:6]),
    ]
    return (number, corrupted[number % 9], 0) if number % 9 < 3 else (number, text, 1)


def test_features_include_unigrams_bigrams_and_char_ngrams():
    def count_features(text):
        return Counter(
            np.concatenate(list(classifier.features(text.encode(), 30))).tolist()
        )

    # End token, two unigrams, one bigram, and 3 + 2 + 1 n-grams of " ab " and 2 + 1 of " é ".
    assert count_features("ab\né").total() == 1 + 2 + 1 + 6 + 3
    assert (count_features("ab é") - count_features("é ab")).total() == 1
    assert count_features("").total() == 1
    assert count_features("ab " * 70_000).total() == 8 * 70_000


def test_predicts_held_out_rows_without_label_leakage(spark, run_query):
    examples = list(map(example, range(300)))
    rows = [
        *(row[:2] for row in examples),
        (777, examples[0][1]),
        *make_edge_case_rows(),
    ]

    def collect_scores(label_fn):
        labels = [(i, label_fn(i, quality)) for i, _, quality in examples] + [
            (9003, None),
            (None, 1),
        ]
        labels_df = create_local_dataframe(
            spark, labels, {"doc_id": "bigint", "quality": "int"}
        )
        return run_query(
            queries.quality_scores, documents=documents(spark, rows), labels=labels_df
        ).collect()

    result = collect_scores(lambda doc_id, quality: quality)
    assert Counter(result) == Counter(
        collect_scores(lambda doc_id, quality: quality ^ is_held_out(doc_id))
    )
    assert Counter(row[:2] for row in result) == Counter(
        (i, is_held_out(i)) for i, _ in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in result
    )
    by_id = {row.doc_id: row for row in result}
    assert by_id[777].score == by_id[0].score and by_id[9000].score == by_id[9001].score
    correct = [
        by_id[i].predicted == quality for i, _, quality in examples if is_held_out(i)
    ]
    assert np.mean(correct) > 0.95


def test_held_out_accuracy_on_sample_data(spark, larger_sample_dir):
    scores = queries.quality_scores(spark, larger_sample_dir).filter("held_out")
    labelled = scores.join(
        queries.table(spark, larger_sample_dir, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.predicted == row.quality for row in labelled]) > 0.95


def test_training_sample_respects_row_and_byte_limits(spark):
    docs = documents(
        spark, [(doc_id, "x" * 100) for doc_id in range(50)] * 2 + [(50, "x" * 5000)]
    )
    labels = create_local_dataframe(
        spark, [(doc_id, doc_id % 2) for doc_id in range(500)], LABEL_SCHEMA
    )
    for config, expected_count in (
        (TrainingConfig(max_rows=7), 7),
        (TrainingConfig(max_bytes=1250), 12),
    ):
        sample = classifier.sample_training_data(docs, labels, config).collect()
        assert len(sample) == len(set(sample)) == expected_count


def test_scores_default_to_half_without_labels(spark):
    docs = documents(spark, [(1, "some text"), (2, None)])
    model = classifier.fit(docs, create_local_dataframe(spark, [], LABEL_SCHEMA))
    assert [row.score for row in classifier.score(docs, model).collect()] == [0.5, 0.5]
