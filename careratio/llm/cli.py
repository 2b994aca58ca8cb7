"""Corpus preprocessing commands. Each reads Parquet from SOURCE and writes a new TARGET."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from careratio.llm import (
    classifier,
    licenses,
    main_text,
    packing,
    pii,
    quality_rules,
    queries,
    sharding,
    simhash,
    tokens,
    vector_search,
)
from careratio.session import build_session
from careratio.sources import files

# Options and defaults for each command. A type in place of a default marks a required option.
_COMMAND_OPTIONS = {
    "extract": {},
    "rules": {},
    "dedup": {
        "shingle_words": simhash.SHINGLE_WORDS,
        "max_distance": simhash.MAX_DISTANCE,
    },
    "redact": {},
    "licenses": {"min_coverage": licenses.MIN_COVERAGE},
    "train": {"labels": str, "label_column": "quality"},
    "select": {"model": str, "min_score": queries.MIN_QUALITY_SCORE},
    "mix": {"token_share": queries.TOKEN_SHARE},
    "pack": {
        "tokenizer": str,
        "end_id": int,
        "pad_id": 0,
        "capacity": queries.SEQUENCE_TOKENS,
    },
    "shard": {"shards": queries.NUM_SHARDS},
    "search": {"queries": str, "k": queries.NUM_NEIGHBOURS},
}


class Commands:
    """Subcommand handlers. Each returns a DataFrame to write, or writes its own output."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.source = spark.read.parquet(options.source)

    def extract(self) -> DataFrame:
        """Extract the main text of every page."""
        return main_text.extract_main_text(self.source)

    def rules(self) -> DataFrame:
        """Keep the documents that pass the quality rules."""
        return quality_rules.filter_passing(self.source)

    def dedup(self) -> DataFrame:
        """Drop near-duplicate documents, keeping one per group."""
        shingle_words = self.options.shingle_words
        max_distance = self.options.max_distance
        return simhash.drop_near_duplicates(self.source, shingle_words, max_distance)

    def redact(self) -> DataFrame:
        """Replace PII with placeholders."""
        return pii.redact(self.source)

    def licenses(self) -> DataFrame:
        """List the licence notices in every document."""
        return licenses.scan_licenses(
            self.source, min_coverage=self.options.min_coverage
        )

    def train(self) -> None:
        """Fit a classifier on the documents labelled 0 or 1 in LABELS, and save it."""
        raw_labels = self.spark.read.parquet(self.options.labels)
        labels = raw_labels.select(
            "doc_id", raw_labels[self.options.label_column].alias("label")
        )
        classifier.fit(self.source, labels).save(self.spark, self.options.target)

    def select(self) -> DataFrame:
        """Keep the documents that score at least MIN_SCORE with a saved classifier."""
        model = classifier.Model.load(self.spark, self.options.model)
        return classifier.filter_by_score(self.source, model, self.options.min_score)

    def mix(self) -> DataFrame:
        """Sample a fraction of the words, downsampling larger sources, languages and topics."""
        return queries.sample_mixture(self.source, self.options.token_share)

    def pack(self) -> DataFrame:
        """Tokenize with any `tokenizers` library file and pack into padded training sequences."""
        capacity = self.options.capacity
        encoder = tokens.Encoder(self.options.tokenizer, self.options.end_id)
        packed_df = packing.pack(
            tokens.chunk_documents(self.source, encoder, capacity), capacity
        )
        return packing.assemble_sequences(packed_df, capacity, self.options.pad_id)

    def shard(self) -> None:
        """Write ids and texts to shards of roughly equal byte size."""
        sharded_df = sharding.assign_shards(
            sharding.compute_document_sizes(self.source), self.options.shards
        )
        sharding.write_shards(sharded_df, self.options.target)

    def search(self) -> DataFrame:
        """Find the top K matches by inner product for every vector in QUERIES."""
        queries_df = self.spark.read.parquet(self.options.queries)
        return vector_search.top_inner_products(queries_df, self.source, self.options.k)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="careratio.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, options in _COMMAND_OPTIONS.items():
        description = getattr(Commands, name).__doc__
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument("source")
        subparser.add_argument("target")
        for option, default in options.items():
            flag = f"--{option.replace('_', '-')}"
            if isinstance(default, type):
                subparser.add_argument(flag, type=default, required=True)
            else:
                help_text = f"{default} by default"
                subparser.add_argument(
                    flag, type=type(default), default=default, help=help_text
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, failing fast if the target already exists."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    spark = build_session()
    if files.exists(spark, options.target):
        parser.error(f"{options.target} exists already")
    result = getattr(Commands(spark, options), options.command)()
    if result is not None:
        result.write.parquet(options.target)
