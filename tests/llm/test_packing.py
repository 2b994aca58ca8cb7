"""Tests for tokenization, subset-sum packing plans and the sequence assembly round trip."""

import os
from collections import Counter, defaultdict
from itertools import accumulate, product
from pathlib import Path
from random import Random
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from careratio.llm import packing, queries, tokens
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def encoder():
    return queries.load_word_encoder()


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


EDGE_CASE_STRINGS = [" ", "\n", "\x0b", " ", "́", "'s", "Σ", "İ", "<|endoftext|>"]
PLAIN_TEXT = st.text("aeZÉñßÿ ,.!?", max_size=9) | st.text("stA '\")<|>_#", max_size=9)
FRAGMENTS = st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=4) | PLAIN_TEXT


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(FRAGMENTS, max_size=12).map("".join))
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, text):
    assert encoder.encode(text.encode()) == tokens.serialize_ids(plain_ids(text))


@pytest.mark.parametrize("remembered_bytes", [0, 8000, 10**7])
def test_word_cache_does_not_change_token_ids(
    encoder, plain_ids, monkeypatch, remembered_bytes
):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", remembered_bytes)
    encode = encoder.for_task()
    for seed in range(5):
        texts = [
            "",
            prose(seed),
            " \n",
            f" {prose(seed + 1).upper()} no.{seed} (病院) ",
        ]
        expected = [tokens.serialize_ids(plain_ids(text)) for text in texts]
        assert encode([text.encode() for text in texts]) == expected


def test_invalid_utf8_is_encoded_as_replacement_character(encoder, plain_ids):
    # The input deliberately contains an invalid UTF-8 byte.
    expected = plain_ids("a\N{REPLACEMENT CHARACTER}b c")
    assert encoder.encode(b"a\xffb c") == tokens.serialize_ids(expected)


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="independently"):
        tokens.WordEncoder(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 6), max_size=4),
    st.integers(0, 90),
)
def test_subset_sum_matches_brute_force_optimum(counts, capacity):
    selected = packing.solve_subset_sum(sorted(counts, reverse=True), counts, capacity)
    candidates = product(
        *(range(0, length * count + 1, length) for length, count in counts.items())
    )
    assert selected <= Counter(counts)
    assert sum(selected.elements()) == max(
        total for total in map(sum, candidates) if total <= capacity
    )


def test_plan_packs_tighter_than_first_fit():
    # First fit would pack length-4 chunks in pairs and length-3 chunks in triples.
    patterns = packing.plan_patterns({4: 10**11, 3: 2 * 10**11}, 10)
    assert list(patterns) == [({4: 1, 3: 2}, 10**11)]


def test_plan_for_billions_of_chunks_has_few_patterns_and_little_padding():
    rng = Random(0)
    histogram = {
        length: rng.randrange(10**11) // (length + 300) for length in range(1, 4097)
    }
    patterns = list(packing.plan_patterns(histogram, 4096))
    packed_counts = Counter()
    for pattern, repeats in patterns:
        assert sum(pattern.elements()) <= 4096
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == histogram and len(patterns) < 3 * 4096
    total_tokens = sum(length * count for length, count in histogram.items())
    assert total_tokens > 0.999 * 4096 * sum(repeats for _, repeats in patterns)


def test_query_packs_every_token_exactly_once(spark, run_query, plain_ids):
    rows = [(i, prose(i, 20 + i * 3)) for i in range(150)]
    rows += [(200 + i, prose("copy", 30)) for i in range(300)]
    rows += [(600, "a " * 4095), (601, "a " * 4096), *make_edge_case_rows()]
    actual = run_query(
        queries.packed_pieces, documents=documents(spark, rows)
    ).collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = plain_ids(text)
        for start in range(0, len(ids), 4096):
            chunk = ids[start : start + 4096]
            expected[
                doc_id, start, len(chunk), crc32(tokens.serialize_ids(chunk)), len(ids)
            ] += 1
    assert Counter(row[:5] for row in actual) == expected

    sequences = defaultdict(list)
    for row in actual:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 4096
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= sum(row.length for row in actual) // 4096 + 2


@pytest.mark.parametrize("length", [1366, 2049, 2500, 3000, 4000])
def test_dominant_chunk_length_is_split_to_reduce_padding(length):
    splits, plan = packing.plan_splits({length: 10**9, 7: 100}, 4096)
    assert sum(splits[length]) == length and len(splits[length]) <= 5
    assert length * 10**9 > 0.99 * 4096 * (sum(repeats for _, repeats in plan) - 2)


def test_splitting_does_not_recompute_materialized_chunks(spark, encoder):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    rows = [(i, " ".join("abcdefghijklmnopqrstuvwxyz")) for i in range(400)]
    chunks_df = tokens.chunk_documents(documents(spark, rows).coalesce(1), encoder, 48)
    assert packing.pack(
        chunks_df.mapInArrow(count_rows, chunks_df.schema), 48
    ).count() > len(rows)
    assert rows_computed.value == len(rows)


@pytest.mark.parametrize("copies", [0, 400])
def test_documents_round_trip_through_packed_sequences(
    spark, encoder, plain_ids, copies
):
    rows = [(i, prose(i, i)) for i in range(40)]
    rows += [(100 + i, " ".join("abcdefghijklmnopqrstuvwxyz")) for i in range(copies)]
    chunks_df = with_conflicting_columns(
        tokens.chunk_documents(documents(spark, rows), encoder, 48)
    )
    packed_df = packing.pack(chunks_df, 48)
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, 48, pad_id=7).collect()
    }
    restored = defaultdict(bytes)
    for chunk in packed_df.orderBy("start").collect():
        assert (chunk.rank, chunk.run, chunk.bucket) == (
            "own rank",
            "own run",
            "own bucket",
        )
        ids = sequences[chunk.sequence_id].ids
        restored[chunk.doc_id] += ids[
            4 * chunk.offset : 4 * (chunk.offset + chunk.length)
        ]
    assert restored == {
        doc_id: tokens.serialize_ids(plain_ids(text)) for doc_id, text in rows
    }
    assert sum(map(len, restored.values())) / 4 > 0.99 * 48 * (len(sequences) - 2)
    for sequence in sequences.values():
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 48 - sequence.n_tokens
        assert sequence.ids[4 * sequence.n_tokens :] == tokens.serialize_ids(
            [7] * padding
        )
    with pytest.raises(ValueError, match="from 1 to 47"):
        packing.pack(chunks_df, 47)
