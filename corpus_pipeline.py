"""From raw documents to training ids, in stages.

Every stage takes (spark, documents, tables folder) and works on all that the
stage before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm import decontaminate, language, lines, pieces, simhash
from lakeloom.llm.common import stored
from lakeloom.llm.corpus import tokenizer_file
from lakeloom.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in missing labels.

    If no document is labelled, there is nothing to learn languages from: then only
    null texts and texts without a letter are dropped, and ``lang`` stays null.
    """
    trees = language.fit_trees(docs)
    if not trees.languages:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(COLUMNS)
    found = language.detect_languages(docs, trees)
    kept = found.where(F.col("lang_pred") != language.UNDETERMINED)
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(COLUMNS)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out the lines that a source repeats over its documents."""
    cleaned = lines.drop_site_boilerplate(docs.withColumn("host", F.col("source")))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3).select(COLUMNS)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark")).select(COLUMNS)


def piece_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode what is left; the decoded text stands beside the ids."""
    return pieces.encode_and_decode(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language ID", known_language),
    ("line dedup", without_boilerplate),
    ("SimHash near-dedup", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("SentencePiece encoding and decoding", piece_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
