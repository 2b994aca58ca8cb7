"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the previous stage's full output. All but the
last preserve their input columns. Edge cases are handled by each stage's underlying operator.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careratio.llm import packing, pii, quality_rules, queries, simhash, tokens
from careratio.llm.frames import materialize_parquet
from careratio.llm.runs import run_stages
from careratio.session import build_session


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality_rules.filter_passing(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the production mixture of sources, languages and topics."""
    return queries.sample_mixture(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and assign each chunk and its `ids` to a sequence. See `packing.assemble_sequences`."""
    chunks = tokens.chunk_documents(
        docs, queries.load_word_encoder(), queries.SEQUENCE_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack(chunks, queries.SEQUENCE_TOKENS).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_duplicates", deduplicate),
    ("personal_data", mask_personal_data),
    ("source_mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared directory."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = materialize_parquet(stage_fn(spark, docs, sf_dir), name)
    return docs


def build(spark: SparkSession, sf_dir: str, target: str) -> DataFrame:
    """Like `run`, but save stage outputs under `target`, resume if interrupted, and return a report."""
    return run_stages(queries.table(spark, sf_dir, "documents"), STAGES, sf_dir, target)


def main() -> None:
    """Build a corpus from the command line and print the per-stage report."""
    parser = argparse.ArgumentParser(
        description="From raw documents to training sequences."
    )
    parser.add_argument("folder", help="the folder that holds documents.parquet")
    parser.add_argument(
        "target", help="where the stages are saved; the same one resumes a run"
    )
    args = parser.parse_args()
    build(build_session(), args.folder, args.target).show(truncate=False)


if __name__ == "__main__":
    main()
