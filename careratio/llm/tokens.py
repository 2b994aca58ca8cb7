"""Tokenize whole documents and split the token ids into chunks that fit a training sequence.

Ids are serialized to binary as little-endian unsigned 32-bit integers.
"""

import string
import struct
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from careratio.llm.texts import (
    decoded,
    iter_minibatches,
    limit_arrow_batch_size,
    to_utf8,
)

ID_BYTES = 4

# Larger batches have a higher share of duplicate words, which are tokenized only once.
_BATCH_BYTES = 2**22
_WORD_BATCH_SIZE = 256

# Size limit for a task's cache of words and their ids. The cache keeps the first words seen, which
# include all the frequent ones.
_REMEMBERED_BYTES = 20 * 2**20

# Most words are "plain": Latin-1 letters with optional trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = string.punctuation
_PLAIN_WORD = f"^[{_LETTERS}]+[[:punct:]]*$"

EncodeTexts = Callable[[list[bytes]], list[bytes]]


def serialize_ids(ids: list[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """A tokenizer loaded from a `tokenizers` file that appends `end_id` to every document."""

    def __init__(self, path: str | Path, end_id: int):
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = serialize_ids([end_id])

    def encode(self, data: bytes) -> bytes:
        """Return the serialized token ids of a UTF-8 text, followed by the end id."""
        return self.for_task()([data])[0]

    def for_task(self) -> EncodeTexts:
        """Return a function that encodes a batch of texts and may cache words between calls."""
        return lambda texts: [self._ids(data) + self._end for data in texts]

    def _ids(self, data: bytes) -> bytes:
        return serialize_ids(
            self._tokenizer.encode(decoded(data), add_special_tokens=False).ids
        )


class WordEncoder(Encoder):
    """A faster encoder for tokenizers that drop whitespace and split letters from punctuation.

    Such tokenizers encode each word independently, so frequent words are tokenized only once. The
    letters of a plain word go directly to the tokenizer's model, bypassing the normalization and
    pre-tokenization that dominate the runtime. A tokenizer is rejected if this changes the ids of
    a probe text.
    """

    def __init__(self, path: str | Path, end_id: int):
        super().__init__(path, end_id)
        self._spelling = {
            ord(letter): self._as_the_model_sees(letter) for letter in _LETTERS
        }
        uppercase = string.ascii_uppercase
        self._ignores_case = uppercase.translate(self._spelling) == uppercase.lower()
        probe = f"{_LETTERS}{_PUNCTUATION} Word's 1. End,".join(
            string.whitespace
        ).encode()
        if self.encode(probe) != self._ids(probe) + self._end:
            raise ValueError(f"The tokenizer {path} does not treat words independently")

    def for_task(self) -> EncodeTexts:
        """Return a batch encoder matching `Encoder`. Only uncached words are copied out of Arrow."""
        model_tokenizer = Tokenizer(self._tokenizer.model)
        stem_cache = _Vocabulary(
            lambda stems: _tokenize_words(
                model_tokenizer, [stem.translate(self._spelling) for stem in stems]
            )
        )
        suffix_cache = _Vocabulary(partial(_tokenize_words, self._tokenizer))

        def encode(texts: list[bytes]) -> list[bytes]:
            words = pc.ascii_split_whitespace(
                pa.array(map(decoded, texts), pa.string())
            )
            dict_encoded = words.flatten().dictionary_encode()
            stems, suffixes = self._parted(dict_encoded.dictionary)
            ids = pc.binary_join_element_wise(
                stem_cache.ids_of(stems), suffix_cache.ids_of(suffixes), b""
            )
            ids_by_text = pa.ListArray.from_arrays(
                words.offsets, ids.take(dict_encoded.indices)
            )
            return [
                text_ids + self._end
                for text_ids in pc.binary_join(ids_by_text, b"").to_pylist()
            ]

        return encode

    def _parted(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Split plain words into letter stem and punctuation suffix. Other words are all suffix."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
        stems = pc.if_else(is_plain, pc.ascii_rtrim(words, _PUNCTUATION), "")
        suffixes = pc.if_else(is_plain, pc.utf8_ltrim(words, _LETTERS), words)
        return pc.ascii_lower(stems) if self._ignores_case else stems, suffixes

    def _as_the_model_sees(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return pre_tokenizer.pre_tokenize_str(text)[0][0] if pre_tokenizer else text


class _Vocabulary:
    """A size-bounded cache of token ids by word that calls `tokenize` on cache misses."""

    def __init__(self, tokenize: Callable[[list[str]], pa.Array]):
        self._tokenize = tokenize
        self._words = pa.array([""])
        self._ids = pa.array([b""])

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return the serialized token ids of each word."""
        num_cached = len(self._words)
        # Dictionary encoding preserves first-seen order, so cached words keep their indices.
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_words = (
            dict_encoded.dictionary[num_cached:].to_numpy(zero_copy_only=False).tolist()
        )
        ids = pa.concat_arrays([self._ids, self._tokenize(new_words)])
        if dict_encoded.dictionary.nbytes + ids.nbytes <= _REMEMBERED_BYTES:
            self._words, self._ids = dict_encoded.dictionary, ids
        return ids.take(dict_encoded.indices[num_cached:])


def _tokenize_words(tokenizer: Tokenizer, words: list[str]) -> pa.Array:
    ids, token_counts = [], [[0]]
    for batch in batched(words, _WORD_BATCH_SIZE):
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(serialize_ids(encoding.ids))
        token_counts.append(
            np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
        )
    offsets = ID_BYTES * np.concatenate(token_counts).cumsum(dtype=np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(ids))]
    return pa.Array.from_buffers(pa.binary(), len(words), buffers)


def chunk_documents(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Tokenize each document into chunks of at most `capacity` tokens, returning `doc_id`, `start`,
    `length`, `doc_tokens` and `ids` for each chunk.

    A null or empty text yields one chunk with only the end id. Duplicate rows yield duplicate chunks.
    """
    limit_arrow_batch_size(docs.sparkSession)
    chunk_bytes = capacity * ID_BYTES

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = encoder.for_task()
        for batch in batches:
            row_offset = 0
            for minibatch in iter_minibatches(batch["text"], _BATCH_BYTES):
                chunks = [
                    (row_idx, start, len(ids), ids[start : start + chunk_bytes])
                    for row_idx, ids in enumerate(encode(minibatch), row_offset)
                    for start in range(0, len(ids), chunk_bytes)
                ]
                row_indices, *columns = map(pa.array, zip(*chunks))
                names = ["doc_id", "start_byte", "doc_bytes", "ids"]
                yield pa.record_batch(
                    [batch["doc_id"].take(row_indices), *columns], names
                )
                row_offset += len(minibatch)

    texts = docs.select(docs["doc_id"].cast("long"), to_utf8("text").alias("text"))
    chunks = texts.mapInArrow(
        tokenize_and_chunk, "doc_id long, start_byte long, doc_bytes long, ids binary"
    )
    return chunks.selectExpr(
        "doc_id",
        f"start_byte DIV {ID_BYTES} AS start",
        f"octet_length(ids) DIV {ID_BYTES} AS length",
        f"doc_bytes DIV {ID_BYTES} AS doc_tokens",
        "ids",
    )
