"""The operators applied to the stored corpus tables.

Each job takes (spark, tables folder) and reads ``documents``, ``pages``,
``embeddings`` or ``benchmark`` whole. A document's site is its ``source``.
"""

from __future__ import annotations

import os
import secrets
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm import (
    clusters,
    decontaminate,
    filter_audit,
    language,
    lines,
    neighbours,
    pieces,
    repeats,
    simhash,
    surrogates,
    token_shards,
    url_rules,
)
from lakeloom.session import new_run_dir
from lakeloom.sources.tables import read_table

#: Url rules of the corpus: host, path, verdict.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file, from ``folder`` or the folder that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with each document's site as ``host``."""
    return read_table(spark, tables_dir, "documents").withColumn("host", F.col("source"))


def token_shard_index(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode the corpus into shard files and list each document's place in them."""
    path = new_run_dir(spark, "token_shards")
    vocabulary = tokenizer_file("byte_bpe_50k.json", tokenizers).decode()
    token_shards.write_token_shards(documents(spark, tables_dir), path, vocabulary)
    return token_shards.read_token_shards(spark, path)


def site_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that its site repeats."""
    return lines.drop_site_boilerplate(documents(spark, tables_dir)).select("doc_id", "text", "lines_dropped")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def personal_data_surrogates(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """Every document with surrogates for its personal data.

    Whoever knows the key can undo most surrogates. It comes from the caller or from the
    environment variable SURROGATE_KEY; without either, a new one is drawn and forgotten after the run.
    """
    key = key or os.environ.get("SURROGATE_KEY", "").encode() or secrets.token_bytes(64)
    return surrogates.replace_personal_data(documents(spark, tables_dir), key)


def piece_encoding(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's piece ids and the text that they decode to."""
    return pieces.encode_and_decode(documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model", tokenizers))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return simhash.near_duplicates(documents(spark, tables_dir))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text measures and whether it is good enough to keep."""
    return lines.judge_quality(documents(spark, tables_dir))


def repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier documents."""
    return repeats.drop_repeated_spans(documents(spark, tables_dir))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the place."""
    benchmark = read_table(spark, tables_dir, "benchmark")
    return decontaminate.benchmark_matches(documents(spark, tables_dir), benchmark)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, predicted from the labelled ones."""
    return language.hold_out_languages(documents(spark, tables_dir))


def vector_neighbours(spark: SparkSession, tables_dir: str, every: int = 100) -> DataFrame:
    """The ten nearest vectors of each vector whose id is divisible by ``every``."""
    return neighbours.nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % every == 0)


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's cluster and its distance to the centroid."""
    return clusters.cluster_vectors(read_table(spark, tables_dir, "embeddings"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each text filter removes from each source, in every order of the filters."""
    return filter_audit.audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
