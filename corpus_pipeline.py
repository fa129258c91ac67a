"""The corpus pipeline: from documents to packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``.  What it returns is stored and read back as the
next stage's ``docs``; all but the last keep the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.llm import exact_dedup, jobs, near_dedup, quality
from emporia.llm.frames import stored, unused


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    score = unused(docs, "score")[0]
    scored = quality.with_quality(docs, jobs.quality_model(spark, sf_dir), score_column=score)
    return scored.where(scored[score] >= jobs.LEAST_QUALITY).drop(score)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of identical texts."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: shingles of four words, at most four bits apart."""
    return near_dedup.drop_near_copies(docs, shingle_words=4, most_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixture of domains, languages and sources; a document occurs once for each epoch it is read in."""
    return jobs.mixed(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return jobs.packed_pieces(docs)


STAGES = [
    ("quality", keep_good),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mixture", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents of ``sf_dir``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
