"""Queries that run each corpus operator on a full table with production settings.

The data directory contains ``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels``
as ``NAME.parquet``. Long values, such as id lists and texts, are reported as SHA-256 digests.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patchfirst.llm import (
    decontamination,
    embedding_dedup,
    quality,
    secret_scan,
    sharding,
    simhash,
    substring_dedup,
    tokenization,
    training_shards,
    url_filter,
)
from patchfirst.llm.boosting import Forest
from patchfirst.llm.tokenization import Tokenizer
from patchfirst.runtime.scratch import create_scratch_folder, staged
from patchfirst.sources.files import escape_glob

SITE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
# Patterns for gambling, drug spam, adult content, link farms and ads, used if no site rule matches.
WILDCARD_RULES = [
    ("block", "^casino^"),
    ("block", "^free-bets^"),
    ("block", "^cheap-pills^"),
    ("block", "^porn^"),
    ("block", "||adult-"),
    ("block", "||spam-"),
    ("block", "||ads^"),
    ("block", "/banner/*.gif|"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def load_tokenizer(spark: SparkSession, tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the 32,000-piece model from ``tokenizer_dir`` (default: local ``$TOKENIZER_DIR``)."""
    model_dir = tokenizer_dir or f"file:{Path(os.environ['TOKENIZER_DIR']).absolute()}"
    return Tokenizer.load(spark, f"{model_dir}/piece_bpe_32k.model")


def train_quality_model(spark: SparkSession, data_dir: str) -> Forest:
    """Train the quality classifier, holding out a quarter of the labels."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return quality.train_classifier(read_table(spark, data_dir, "documents"), labels)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _digest(items: Column) -> Column:
    return F.sha2(F.array_join(items, ","), 256)


def _create_literal_df(
    spark: SparkSession, rows: list[tuple], *column_names: str
) -> DataFrame:
    structs = (F.struct(*map(F.lit, row)) for row in rows)
    return (
        spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs))).toDF(*column_names)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the deciding site ``rule`` or ``pattern``."""
    sites = _create_literal_df(spark, SITE_RULES, "verdict", "host", "path")
    patterns = _create_literal_df(spark, WILDCARD_RULES, "verdict", "pattern")
    rules = url_filter.build_site_rules(sites).unionByName(
        url_filter.build_wildcard_rules(patterns)
    )
    return url_filter.apply_url_rules(
        read_table(spark, data_dir, "pages"), rules
    ).select(
        "page_id",
        "host",
        "path",
        F.when(F.col("rule_kind") == "site", F.col("rule")).alias("rule"),
        "verdict",
        F.when(F.col("rule_kind") == "wildcard", F.col("rule")).alias("pattern"),
    )


def training_sequences(
    spark: SparkSession, data_dir: str, output: str | None = None, key: str = "epoch-0"
) -> DataFrame:
    """Write all documents as binary shards in training order and return each sequence's location.

    Without ``output``, the shards are kept in shared scratch space until the application ends.
    """
    docs = read_table(spark, data_dir, "documents")
    path = output or create_scratch_folder(spark, "training-shards").path
    return training_shards.write_training_shards(docs, load_tokenizer(spark), path, key)


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document."""
    docs = read_table(spark, data_dir, "documents")
    return tokenization.round_trip(docs, load_tokenizer(spark)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _digest(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.mark_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group."""
    return embedding_dedup.group_embeddings(read_table(spark, data_dir, "embeddings"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in each document. The digest covers only pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )

    docs = read_table(spark, data_dir, "documents")
    counts = {
        k: F.size(filter_by_kind(k)).cast("long").alias(f"n_{k}")
        for k in secret_scan.SECRET_KINDS
    }
    pattern_kinds = ("assign", "access", "hex")
    return secret_scan.find_secrets(docs, secret_scan.train_on_corpus(docs)).select(
        "doc_id",
        *(counts[kind] for kind in pattern_kinds),
        _digest(format_spans(filter_by_kind(*pattern_kinds))).alias("base_sha256"),
        F.array_join(format_spans(F.col("secrets")), ",").alias("spans"),
        counts["random"],
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur more than once in the corpus from every document."""
    return substring_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and flag those held out from training."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score_quality(docs, train_quality_model(spark, data_dir)).select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating identical texts.

    ``law`` is the balancing metric. ``grown_shard`` is null because adding a shard moves every
    shard boundary.
    """
    content = F.coalesce("text", F.lit("")).cast("binary")
    doc_sizes_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.xxhash64(content).alias("text_hash"),
    )
    return sharding.assign_shards(
        staged(doc_sizes_df),
        n_shards,
        F.col("size"),
        F.col("text_hash"),
        F.col("doc_id"),
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
