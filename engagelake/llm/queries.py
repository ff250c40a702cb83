"""Corpus jobs over the tables of one folder, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelake.llm import (
    byte_pairs,
    decontamination,
    fuzzy_lines,
    jaccard_join,
    packing,
    periodic_runs,
    personal_data,
    repeated_passages,
    robust_outliers,
    spelling_variants,
    token_counts,
    toxicity,
    url_rules,
)
from engagelake.llm.tables import documents
from engagelake.llm.token_counts import tokenizer_path

URL_RULES = "SELECT * FROM VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow') AS rules(host, path, verdict)"


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind each verdict."""
    return robust_outliers.quality_rules(documents(spark, root)).drop("distance")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences of 1024 tokens."""
    return packing.pack_documents(documents(spark, root), tokenizer_path("byte_bpe_50k.json"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over 2048 tokens."""
    return token_counts.token_counts(documents(spark, root), tokenizer_path("word_bpe_49k.json"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to, over five-word shingles at 80 percent."""
    return jaccard_join.similar_documents(documents(spark, root))


def unrepeated_words(spark: SparkSession, root: str) -> DataFrame:
    """What each document keeps once every repeated passage of 35 words is gone."""
    return repeated_passages.remove_repeated_passages(documents(spark, root)).drop("kept")


def lines_kept_once(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses to copies elsewhere, and a digest of the text it keeps."""
    kept = fuzzy_lines.drop_repeated_lines(documents(spark, root))
    return kept.select("doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages the host and path rules allow or block."""
    return url_rules.judge_urls(spark.read.parquet(os.path.join(root, "pages.parquet")), spark.sql(URL_RULES))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return decontamination.contained_items(documents(spark, root), spark.read.parquet(os.path.join(root, "benchmark.parquet"))).drop("key")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data."""
    return personal_data.find_personal_data(documents(spark, root))


def token_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """How many tokens each document has, with digests of their ids and of the text that these spell again."""
    path = tokenizer_path("word_bpe_49k.json")
    coded = byte_pairs.decode_ids(byte_pairs.encode_texts(documents(spark, root), path), path)
    digests = [F.sha2(F.col(c).cast("binary"), 256).alias(f"{c}_sha256") for c in ("ids", "decoded")]
    return coded.select("doc_id", "n_tokens", *digests)


def repetitions(docs: DataFrame) -> DataFrame:
    """How often and how long each document repeats itself, with digests of all runs and of the text without them."""
    every = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    digests = [F.sha2(x.cast("binary"), 256).alias(f"{name}_sha256") for name, x in (("runs", every), ("collapsed", F.col("collapsed")))]
    return periodic_runs.collapse_runs(docs).select("doc_id", "n_runs", "start", "length", "period", "exponent_milli", *digests)


def held_out() -> Column:
    """Whether a document's label is kept from the classifier, to measure it by."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, root: str) -> toxicity.Classifier:
    """A classifier that learns from the labelled documents that are not held out."""
    labels = spark.read.parquet(os.path.join(root, "labels.parquet")).where(~held_out())
    return toxicity.train(toxicity.labelled_texts(docs, labels))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How toxic each document is, and whether that is too much for its language."""
    docs = documents(spark, root).select("doc_id", "lang", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, docs, root))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted", "rejected")
