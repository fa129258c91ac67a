"""Exact deduplication by progressive refinement: length, then a hash of the first
characters, then a hash of the whole text.

Each step only looks at rows that the step before left in doubt, so whole texts are hashed
for likely copies alone, and a row without a copy is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from emporia.llm.frames import marked, repeated_keys, stored, unused, without

PREFIX_CHARACTERS = 256
RESULTS = ("keep_id", "group_size", "kept")


def _parts(docs: DataFrame, id_column: str, text_column: str) -> tuple[DataFrame, DataFrame, str]:
    """Rows without a copy, rows that share their first characters and length with another
    (both with the result columns), and the latter's column for the whole text's hash."""
    flag, digest, keep, size = unused(docs, "likely_copy", "text_digest", "digest_keep", "digest_size")
    text = F.coalesce(F.col(text_column), F.lit(""))
    length = F.xxhash64(F.octet_length(text))
    start = F.xxhash64(F.octet_length(text), F.substring(text, 1, PREFIX_CHARACTERS))

    same_length = marked(docs, repeated_keys(docs, length), length, flag).where(flag).drop(flag)
    checked = marked(docs, repeated_keys(same_length, start), start, flag)

    doubtful = checked.where(flag).withColumn(digest, F.unhex(F.sha2(text, 256)))
    # Stored, so that the join below shuffles both sides and can split a large group of copies.
    groups = stored(doubtful.groupBy(digest).agg(F.max(id_column).alias(keep), F.count("*").alias(size)), "copies")
    copies = without(doubtful.join(groups, digest), RESULTS if id_column not in RESULTS else ())
    alone = without(checked.where(~F.col(flag)), RESULTS)
    return (
        alone.drop(flag).withColumns({"keep_id": F.col(id_column), "group_size": F.lit(1).cast("long"),
                                      "kept": F.lit(True)}),
        copies.withColumns({"keep_id": F.col(keep), "group_size": F.col(size),
                            "kept": F.col(id_column).eqNullSafe(F.col(keep))}).drop(flag, keep, size),
        digest,
    )


def mark_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All rows of ``docs`` with ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when identical byte for byte; a null text counts as empty.  Of equal
    texts the row with the largest id stays (a null id is smaller than any other; if all
    ids of a group are null, ``keep_id`` is null).  Rows that repeat the staying id along
    with the text are all marked as kept.
    """
    alone, copies, digest = _parts(docs, id_column, text_column)
    return alone.unionByName(copies.drop(digest))


def drop_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of ``docs`` for each distinct text: the one with the largest id.  Rows that
    repeat both id and text leave a single row."""
    alone, copies, digest = _parts(docs, id_column, text_column)
    kept = copies.where("kept").dropDuplicates([digest]).drop(digest)
    return alone.unionByName(kept).select(*docs.columns)
