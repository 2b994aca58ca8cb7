"""Near-duplicate detection using SimHash fingerprints.

Documents with the same fingerprint collapse into one node, so exact duplicates add no search cost.
The `hamming` module finds edges between nodes, and each connected component is a duplicate group.

Null texts are treated as empty. Texts without words get fingerprint zero, matched like any other.
"""

from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from careratio.llm.frames import skew_left_join, unique_column_name
from careratio.llm.hamming import CODE_BITS, find_spanning_edges
from careratio.llm.texts import map_texts, to_utf8
from careratio.operators.components import find_connected_components
from careratio.operators.joins import join_lookup
from careratio.operators.sizing import checkpoint_and_measure, measure_size
from careratio.sources.scratch import checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

_HASH_BATCH_SIZE = 2**16 - 1


def fingerprint(data: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes.

    Only ASCII letters are lowercased. A text shorter than one shingle is used as a single shingle.
    """
    words = data.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(CODE_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, CODE_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its group).

    Duplicate rows are preserved. Rows with a null id are matched like any other, and a group with
    only null ids has a null `component_id`.
    """
    return _with_canonical_keys(docs, shingle_words, max_distance).select(
        "identity.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per group, the one with the smallest id, even if duplicated."""
    key_col = unique_column_name(docs, "identity")
    key_counts = (
        _with_canonical_keys(docs, shingle_words, max_distance)
        .groupBy(F.col("identity").alias(key_col), F.expr("identity = keeper AS keeps"))
        .count()
    )
    # Join only the duplicates' keys, which avoids shuffling the texts when duplicates are few.
    duplicates = checkpoint_and_measure(key_counts.filter("NOT keeps OR count > 1"))
    keyed_docs = docs.withColumn(key_col, _row_key())
    deduped = join_lookup(
        keyed_docs,
        duplicates.bounding(duplicates.frame.select(key_col)),
        [key_col],
        "anti",
    )
    repeated_keys = measure_size(duplicates.frame.filter("keeps").select(key_col))
    if repeated_keys.size_bytes:
        deduped = deduped.unionByName(
            join_lookup(keyed_docs, repeated_keys, [key_col], "semi").dropDuplicates(
                [key_col]
            )
        )
    return deduped.drop(key_col)


def _row_key() -> Column:
    """Build a key that distinguishes rows with duplicate or null ids. Sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64(to_utf8("text")).alias("text_hash"),
    )


def _with_canonical_keys(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key (`identity`), `fingerprint` and its group's smallest key (`keeper`)."""
    simhash = map_texts(lambda data: fingerprint(data, shingle_words), "text", "long")
    fingerprints = checkpoint(
        docs.select(_row_key().alias("identity"), simhash.alias("fingerprint"))
    )
    codes = checkpoint(
        fingerprints.select(F.col("fingerprint").alias("code")).distinct()
    )
    roots = find_connected_components(find_spanning_edges(codes, max_distance)).toDF(
        "fingerprint", "root"
    )
    with_roots = skew_left_join(fingerprints, roots, "fingerprint")
    with_roots = checkpoint(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    groups = with_roots.groupBy("root").agg(
        F.min("identity").alias("keeper"), F.count("*").alias("n")
    )
    duplicate_groups = checkpoint(groups.filter("n > 1").drop("n"))
    return skew_left_join(with_roots, duplicate_groups, "root").withColumn(
        "keeper", F.coalesce("keeper", "identity")
    )
