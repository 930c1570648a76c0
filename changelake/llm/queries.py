"""Predefined queries that run each operator over a corpus directory with its production settings.

The directory contains ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text), ``labels``
(doc_id, quality, toxic) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm import (
    decontamination,
    language,
    licenses,
    lm_scoring,
    mixing,
    quality,
    secret_scans,
    sharding,
)
from changelake.llm.simhash import near_duplicate_groups
from changelake.llm.url_filters import ALLOW, BLOCK, filter_urls
from changelake.operators.keyed import skew_aware_join
from changelake.operators.reports import explode_entries
from changelake.session import materialize, get_shared_dir
from changelake.storage import folders

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 40
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(folders.join_path(str(data_dir), f"{name}.parquet"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark, the matching items and a contamination flag."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        _format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words ``taken`` from each document, with round-robin source weights 5, 2, 1 and up to three epochs."""
    docs = read_table(spark, data_dir, "documents")
    text = F.col("text")
    metric_cols = [
        mixing.word_count(text).alias("size"),
        mixing.prose_quality(text).alias("quality"),
    ]
    metrics_df = materialize(docs.select("doc_id", "source", *metric_cols))
    weights = mixing.assign_round_robin_weights(metrics_df, SOURCE_WEIGHTS)
    return mixing.mix_sources(
        metrics_df, weights, size=F.col("size"), quality=F.col("quality")
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "source",
        "copies",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions a license by name (the baseline), and all licenses it mentions or quotes."""
    mention_starts = F.col("mentions.first_word")
    mention_labels = F.col("mentions.label")
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("bigint").alias("n_base"),
        F.array_min(mention_starts).alias("first_word"),
        F.array_max(mention_starts).alias("last_word"),
        _format_sorted_distinct(mention_labels).alias("base_labels"),
        _format_sorted_distinct(F.concat(mention_labels, F.col("spans.label"))).alias(
            "labels"
        ),
        "score",
        _format_spans(F.col("spans"), "label").alias("spans"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    model = language.train_language_model(docs.where(~F.col("held_out")))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest matching rule, falling back to its host's link graph scores."""
    rule_entries = [
        dict(zip(("host", "path", "verdict"), map(F.lit, rule))) for rule in URL_RULES
    ]
    verdicts_df = filter_urls(
        read_table(spark, data_dir, "pages"),
        spark.range(0, 1, 1, 1).select(explode_entries(rule_entries)),
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 4-word-shingle SimHash and its connected component's lowest ID (Hamming distance <= 4)."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 40 shards balanced by bytes, and return each stored document's location and checksum."""
    sharded_df = sharding.assign_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS
    )
    output_dir = folders.join_path(
        folders.create_owned_dir(spark, get_shared_dir(spark)), "shards"
    )
    return sharding.write_shards(sharded_df, output_dir).select(
        "doc_id",
        "size",
        F.crc32("text").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and whether it passes the rules and a quality model trained on the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return quality.score_quality(docs, model).select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference: documents labelled good and non-toxic vs. the whole corpus."""
    is_good = F.col("quality").eqNullSafe(1) & F.col("toxic").eqNullSafe(0)
    labels = (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.bool_and(is_good).alias("is_good"))
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labelled_df = skew_aware_join(
        docs, materialize(labels.where("is_good")), ["doc_id"], "left"
    )
    return lm_scoring.cross_entropy_difference(labelled_df, F.col("is_good"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets detected in each document by regex (the baseline) and by formats learned from the matches."""
    docs = read_table(spark, data_dir, "documents")
    formats = secret_scans.learn_formats(secret_scans.extract_credentials(docs), docs)
    baseline_secrets = F.filter(
        "secrets", lambda secret: secret["kind"] != secret_scans.LEARNED_KIND
    )
    kinds = F.col("secrets.kind")
    count_cols = [
        (F.size(kinds) - F.size(F.array_remove(kinds, pattern.kind)))
        .cast("bigint")
        .alias(f"n_{pattern.kind}")
        for pattern in secret_scans.PATTERNS
    ]
    return secret_scans.scan_secrets(docs, formats).select(
        "doc_id",
        *count_cols,
        F.sha2(_format_spans(baseline_secrets, "kind"), 256).alias("base_sha256"),
        _format_spans(F.col("secrets"), "kind").alias("spans"),
    )


def _format_sorted_distinct(values: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(values)), ",")


def _format_spans(spans: Column, *names: str) -> Column:
    fields = (*names, "start", "end")
    return F.array_join(
        F.transform(spans, lambda span: F.concat_ws(":", *map(span.getField, fields))),
        ",",
    )
