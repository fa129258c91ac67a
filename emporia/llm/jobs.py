"""The corpus operators applied to a corpus folder: each job takes a ``SparkSession`` and the
folder that holds ``documents.parquet`` and its companion tables, and covers all rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from emporia.llm import (
    exact_dedup, manifest, mixing, near_dedup, packing, passages, quality, rules, sharding, token_files, vector_search,
    whitening,
)
from emporia.llm.frames import stored, text_bytes
from emporia.sources.layout import shared_work_dir

#: 24 equal shards: two regions of three racks with four shards each.
SHARD_TREE = sharding.uniform_tree(regions=2, racks=3, shards=4)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the id that stays of its group of identical texts."""
    docs = table(spark, tables_dir, "documents")
    docs = docs.select("doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return exact_dedup.mark_exact_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot, and its shard after one more shard is added."""
    text = text_bytes("text")
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"))
    placed = sharding.assign_shards(docs, SHARD_TREE)
    grown = sharding.assign_shards(placed, sharding.with_new_region(SHARD_TREE), shard_column="grown_shard")
    return sharding.number_slots(grown).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names on every machine."""
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written to token files and read back: place, length and checksum of each."""
    path = shared_work_dir(spark, "token-files")
    token_files.write_token_files(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 1, path)
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with its checksum."""
    pieces = packing.cut(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return packing.pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return packed_pieces(table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id of its group of near copies."""
    groups = near_dedup.group_near_copies(table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


#: A document is rejected if it is good with a smaller probability than this.
LEAST_QUALITY = 0.3


def quality_model(spark: SparkSession, tables_dir: str) -> quality.QualityModel:
    """The classifier fitted on the labelled documents, but for the fifth held out to measure it."""
    labels = table(spark, tables_dir, "labels").where(~held_out())
    return quality.fit(table(spark, tables_dir, "documents"), labels)


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being good, and whether that suffices to keep it."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.with_quality(docs, quality_model(spark, tables_dir)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words, those removed as repeated passages, and a digest of what is left."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return passages.remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    found = vector_search.nearest_neighbours(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
    return found.select("query_id", "rank", "vec_id", "score")


def mixed(docs: DataFrame) -> DataFrame:
    """``docs`` mixed by domain (a source's name less its number), language and source; tokens are
    counted as words."""
    levels = {"domain": F.regexp_replace("source", r"\d+$", ""), "lang": F.col("lang"), "source": F.col("source")}
    return mixing.mix(docs, levels, F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents a mixture as large as the corpus consists of, and in which epochs."""
    return mixed(table(spark, tables_dir, "documents")).select("doc_id", "lang", "source", "epoch")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measures, and whether it is long and varied enough and the quality rules together keep it."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = rules.judge(stored(rules.with_measures(docs).drop("text"), "measures"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"), "good_probability")


CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def manifest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the manifest, and whether it still folds to the root after a fifth of the
    documents had their capitals A-Z lower-cased."""
    def leaf(text: Column) -> Column:
        return manifest.digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", "source", leaf(F.col("text")).alias("leaf"),
        F.when(tampered, leaf(F.translate("text", CAPITALS, CAPITALS.lower()))).alias("tampered_leaf"))
    # Stored, so that sorting by ranges does not hash the texts twice.
    listed = manifest.manifest(stored(docs, "leaves"), leaf="leaf", group="source", order="doc_id")
    folded = manifest.fold(F.coalesce("tampered_leaf", "leaf"), F.col("proof"))
    return listed.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable vector in fixed-point numbers, whitened: a row for each of its first 16 components.

    ``deviation`` is the squared distance from the mean times the squared number of distinct vectors, which is an
    integer (null beyond 64 bits).  Vectors of another length than most take no part."""
    rows = table(spark, tables_dir, "embeddings").where(F.size("embedding") > 0).where(F.forall(
        "embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    length = rows.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0]
    fixed = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")).cast("long") + 1_000_000)
    vectors = stored(rows.where(F.size("embedding") == F.lit(length)).select("vec_id", fixed.alias("x")), "fixed-point-vectors")
    model = whitening.fit(vectors, "x")
    sums = F.array(*map(F.lit, model.sums)).cast("array<long>")
    squares = F.transform(F.zip_with("x", sums, lambda x, s: F.lit(model.rows) * x - s), lambda d: F.try_multiply(d, d))
    deviation = F.aggregate(squares, F.lit(0).cast("long"), lambda total, square: F.try_add(total, square))
    explained = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances)).cast("array<double>")
    return (whitening.with_whitened(vectors, model, "x")
            .select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("component", "whitened"))
            .select("vec_id", (F.col("component") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("component")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))
