"""End-to-end pipeline tests on synthetic documents, and empty-input tests for every query."""

from collections import Counter

import pytest

import corpus_pipeline
from careratio.llm import queries
from careratio.llm.frames import materialize_parquet
from careratio.sources.literals import create_local_dataframe
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    make_vectors_df,
    with_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark, run_query):
    clean = dict(enumerate(map(prose, range(150))))
    # The email addresses and low-quality texts are synthetic.
    with_pii = {200 + n: f"{prose(200 + n)} user{n}@example.com" for n in range(30)}
    low_quality = {300: prose(300).replace(" ", " ### "), 301: "too short", 302: None}
    duplicates = {400: clean[1], 401: clean[2].replace(" ", "  ")}
    docs = documents(spark, (clean | with_pii | low_quality | duplicates).items())

    outputs = [docs]
    for name, apply in corpus_pipeline.STAGES[:-1]:
        outputs.append(materialize_parquet(apply(spark, outputs[-1], ""), name))
        assert outputs[-1].dtypes == docs.dtypes
    filtered, deduplicated, redacted, sampled = (
        {row.doc_id: row for row in df.collect()} for df in outputs[1:]
    )
    assert filtered.keys() == (clean | with_pii | duplicates).keys()
    assert deduplicated.keys() == redacted.keys() == (clean | with_pii).keys()
    assert all(redacted[doc_id] == deduplicated[doc_id] for doc_id in clean)
    assert all(
        redacted[doc_id].text == f"{prose(doc_id)} [EMAIL]" for doc_id in with_pii
    )
    assert all(row.n_chars == len(row.text) for row in redacted.values())
    assert (
        sampled.items() < redacted.items()
        and 0.45 < len(sampled) / len(redacted) < 0.75
    )

    encoder = queries.load_word_encoder()
    chunks = run_query(corpus_pipeline.run, documents=docs).collect()
    expected = [
        (doc_id, encoder.encode(row.text.encode())) for doc_id, row in sampled.items()
    ]
    assert sorted((chunk.doc_id, chunk.ids) for chunk in chunks) == sorted(expected)


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_rows_and_conflicting_columns(spark, name, apply):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    result_df = apply(spark, docs, "")
    if name == "packing":
        assert result_df.filter("start = 0").count() == docs.count()
    else:
        output_rows, input_rows = (
            Counter(df.drop("text", "n_chars").collect()) for df in (result_df, docs)
        )
        assert result_df.dtypes == docs.dtypes and Counter() < output_rows <= input_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.personal_data,
        queries.article_texts,
        queries.quality_verdicts,
        queries.nearest_vectors,
        queries.near_duplicates,
        queries.packed_pieces,
        queries.source_mixture,
        queries.quality_scores,
        queries.license_labels,
        queries.balanced_shards,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    tables = {
        "documents": documents(spark, []),
        "embeddings": make_vectors_df(spark, []),
        "pages": create_local_dataframe(
            spark, [], {"page_id": "bigint", "url": "string", "html": "string"}
        ),
        "labels": create_local_dataframe(
            spark, [], {"doc_id": "bigint", "quality": "int"}
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)
