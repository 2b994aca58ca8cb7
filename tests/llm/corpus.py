"""Small synthetic corpora, including edge cases that every operator must handle."""

import re
from random import Random

import pyarrow as pa

from careratio.sources.literals import create_local_dataframe

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    before bucket cell code count fingerprint group hash identity key label length n n_tokens place
    probability rank report root row run sampled score size spans topic words
""".split()

_SYLLABLES = "ba ce di fo gu ha ki lo mu ne pa ré si tö vu".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def prose(seed, n_words=120):
    """Generate sentences of random words, deterministically for a given seed."""
    rng = Random(seed)
    parts = []
    is_sentence_start = True
    for _ in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts).strip()


def make_edge_case_rows():
    """Return (doc_id, text) rows: nulls, blanks, special characters, long texts, duplicate rows and ids."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c"),
        (9003, "One"),
        (9004, "İSTANBUL KELVIN ÉTÉ no break\x1cfile\x85next 病院 😀\x00nul é ́x"),
        (9005, prose("long", 70_000)),
        (9006, "x" * 50_000),
        (9007, prose("twice")),
        (9007, prose("twice")),
        (9007, prose("same id")),
        (None, prose("no id")),
        (None, None),
        (-(2**63), prose("least id")),
    ]


def documents(spark, rows):
    """Build a documents DataFrame from (doc_id, text) rows, with some null languages and sources."""
    document_rows = [
        (
            doc_id,
            text,
            ["en", "en", "fr", None][i % 4],
            ["a", "b", None][i % 3],
            len(text or ""),
        )
        for i, (doc_id, text) in enumerate(rows)
    ]
    return create_local_dataframe(spark, document_rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df):
    extra_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.selectExpr(
        "*", *(f"'own {name}' AS `{name}`" for name in [*extra_columns, "dotted.name"])
    )


def make_vectors_df(spark, rows, element_type=pa.float32()):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})
    return spark.createDataFrame(
        pa.table([[row[i] for row in rows] for i in (0, 1)], schema=schema)
    )
