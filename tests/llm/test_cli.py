"""End-to-end CLI tests on Parquet files. The email address and low-quality texts are synthetic."""

import os
from pathlib import Path

import pytest

from careratio.llm import queries, tokens
from careratio.llm.cli import main
from careratio.sources.literals import create_local_dataframe
from tests.llm.corpus import documents, prose, make_vectors_df

VALID_TEXTS = dict(enumerate(map(prose, range(20))))
UPPERCASE_TEXTS = {20 + i: prose(20 + i).upper() for i in range(10)}
SPECIAL_CASE_TEXTS = {
    30: VALID_TEXTS[0],
    31: f"{prose(31)} Mail a@example.com. Released under the MIT License.",
}
TEXTS = VALID_TEXTS | UPPERCASE_TEXTS | SPECIAL_CASE_TEXTS


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    page = (1, "u", f"<nav>Home</nav><p>{VALID_TEXTS[0]}")
    labels = [(doc_id, int(doc_id in VALID_TEXTS)) for doc_id in range(5, 27)]
    tables = {
        "documents": documents(spark, TEXTS.items()),
        "labels": create_local_dataframe(
            spark, labels, {"doc_id": "bigint", "quality": "int"}
        ),
        "vectors": make_vectors_df(
            spark, [(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [0.0, 2.0])]
        ),
        "pages": spark.createDataFrame([page], "page_id long, url string, html string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{input_dir}/{name}")
    return input_dir


@pytest.fixture
def run(spark, inputs, tmp_path):
    def run_command(command, *options, source="documents"):
        main([command, f"{inputs}/{source}", f"{tmp_path}/{command}", *options])
        return spark.read.parquet(f"{tmp_path}/{command}").collect()

    return run_command


def ids(rows):
    return {row.doc_id for row in rows}


def test_filter_commands_keep_expected_documents(run):
    assert ids(run("rules")) == TEXTS.keys() - UPPERCASE_TEXTS.keys()
    assert ids(run("dedup")) == TEXTS.keys() - {30}
    assert set() < ids(run("mix", "--token-share=0.4")) < TEXTS.keys()


def test_saved_classifier_selects_unseen_documents(run, inputs, tmp_path):
    run("train", f"--labels={inputs}/labels")
    assert (
        ids(run("select", f"--model={tmp_path}/train"))
        == TEXTS.keys() - UPPERCASE_TEXTS.keys()
    )


def test_extracts_text_redacts_pii_and_detects_licenses(run):
    assert run("extract", source="pages")[0].text.split() == VALID_TEXTS[0].split()
    assert ids(row for row in run("redact") if row.text != TEXTS[row.doc_id]) == {31}
    assert ids(row for row in run("licenses") if row.spans) == {31}


def test_pack_and_shard_preserve_all_data(run):
    tokenizer_path = Path(os.environ["TOKENIZER_DIR"]) / queries.TOKENIZER_FILE
    sequences = run(
        "pack", f"--tokenizer={tokenizer_path}", "--end-id=2", "--capacity=512"
    )
    encoded = map(
        tokens.Encoder(tokenizer_path, 2).encode, map(str.encode, TEXTS.values())
    )
    assert sum(row.n_tokens for row in sequences) * tokens.ID_BYTES == sum(
        map(len, encoded)
    )
    sharded = run("shard", "--shards=3")
    assert {row.doc_id: row.text for row in sharded} == TEXTS
    assert {row.shard for row in sharded} == {0, 1, 2}


def test_search_writes_results_and_refuses_to_overwrite(run, inputs):
    result = run("search", f"--queries={inputs}/vectors", "--k=1", source="vectors")
    assert {row.query_id: row.vec_id for row in result} == {1: 2, 2: 3, 3: 2}
    with pytest.raises(SystemExit):
        run("search", f"--queries={inputs}/vectors", source="vectors")
