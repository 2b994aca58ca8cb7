"""Named queries that run the corpus operators on a folder of tables with production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careratio.llm import (
    classifier,
    licenses,
    main_text,
    mixing,
    packing,
    pii,
    quality_rules,
    sharding,
    simhash,
    tokens,
    vector_search,
)
from careratio.llm.frames import materialize_parquet
from careratio.llm.pii_patterns import PATTERN_KINDS
from careratio.llm.texts import to_utf8

NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50
SEQUENCE_TOKENS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
NUM_SHARDS = 40
NUM_FOLDS = 5
MIN_QUALITY_SCORE = 0.3

# Production mixture: sample 60% of the tokens, downweighting larger topics, languages and sources
# relative to smaller ones.
NUM_TOPICS = 8
TOKEN_SHARE = 0.6
MIXTURE_TARGETS = {
    "topic": mixing.Target(exponent=0.8),
    "lang": mixing.Target(exponent=0.7),
    "source": mixing.Target(exponent=0.5),
}

# DuckDB SQL equivalent of `nearest_vectors`. Assumes all vectors have the same dimension.
NEAREST_VECTORS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor({vector_search.SCALE} * x::DOUBLE) FOR x IN embedding] AS components
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
        list_inner_product(asking.components, other.components)::BIGINT AS score
    FROM vectors asking JOIN vectors other ON asking.vec_id <> other.vec_id
    WHERE asking.vec_id % {QUERY_STRIDE} = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= {NUM_NEIGHBOURS}
"""


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `folder`."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def load_word_encoder(tokenizer_dir: str | None = None) -> tokens.Encoder:
    """Load the production tokenizer from `tokenizer_dir`, falling back to `$TOKENIZER_DIR`."""
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return tokens.WordEncoder(folder / TOKENIZER_FILE, EOS_TOKEN_ID)


def with_mixture_columns(docs: DataFrame) -> DataFrame:
    """Derive the `topic` and `n_tokens` columns for the production mixture from `text`."""
    return docs.withColumns(
        {
            "topic": mixing.minhash_topic("text", NUM_TOPICS),
            "n_tokens": mixing.word_count("text"),
        }
    )


def sample_mixture(docs: DataFrame, token_share: float = TOKEN_SHARE) -> DataFrame:
    """Return the rows sampled for the production mixture, unchanged."""
    # Pack the original row into a struct to avoid name collisions with the mixture columns.
    nested_df = docs.select(
        F.struct("*").alias("row"), "doc_id", "source", "lang", "text"
    )
    profiled_df = materialize_parquet(
        with_mixture_columns(nested_df).drop("text"), "profiled"
    )
    return mixing.filter_sampled(profiled_df, MIXTURE_TARGETS, token_share).select(
        "row.*"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a hash of the pattern-matched spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return pii.detect_pii(table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, removing navigation, ads and markup."""
    return main_text.extract_main_text(table(spark, folder, "pages"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and whether it passes the rules."""
    return quality_rules.evaluate_rules(table(spark, folder, "documents")).drop(
        "rejected_by"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for every 50th vector, excluding itself."""
    vectors_df = table(spark, folder, "embeddings")
    queries_df = vectors_df.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return vector_search.top_inner_products(queries_df, vectors_df, NUM_NEIGHBOURS)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the lowest ID of its near-duplicates."""
    groups_df = simhash.find_near_duplicate_groups(table(spark, folder, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each chunk's position in the packed training sequences and its token ID checksum."""

    def replace_ids_with_checksum(chunks_df: DataFrame) -> DataFrame:
        return chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")

    docs = table(spark, folder, "documents")
    chunks_df = tokens.chunk_documents(docs, load_word_encoder(), SEQUENCE_TOKENS)
    return packing.pack(
        chunks_df, SEQUENCE_TOKENS, slim=replace_ids_with_checksum
    ).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's production mixture sampling probability and whether it was sampled."""
    docs = with_mixture_columns(table(spark, folder, "documents"))
    profile_df = materialize_parquet(
        docs.select("doc_id", "source", "lang", "topic", "n_tokens"), "profile"
    )
    return mixing.mix(profile_df, MIXTURE_TARGETS, TOKEN_SHARE)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a quality classifier and score every document, holding out one fold for evaluation."""
    docs = table(spark, folder, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)
    train_labels_df = (
        table(spark, folder, "labels")
        .filter(~is_held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    return classifier.score(docs, classifier.fit(docs, train_labels_df)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels, best match score and exact match positions."""

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(spans.label)), ",")

    spans = F.col("spans")
    exact_spans = F.filter(spans, lambda span: span.exact)
    return licenses.scan_licenses(table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(exact_spans).cast("long").alias("n_base"),
        F.array_min(exact_spans.first_word).alias("first_word"),
        F.array_max(exact_spans.first_word).alias("last_word"),
        format_labels(exact_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        F.zeroifnull(F.array_max(spans.score)).alias("score"),
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard, slot and text checksum, using 40 shards of similar byte size."""
    sizes_df = sharding.compute_document_sizes(table(spark, folder, "documents"))
    checksums_df = sizes_df.withColumn("text_crc32", F.crc32(to_utf8("text"))).drop(
        "text"
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharding.assign_shards(checksums_df, NUM_SHARDS).select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )
