"""Fixity audit of archive replicas with Merkle trees.

Every record of a WARC file is hashed.  The hashes of the records that begin in one range of offsets
make a leaf, sixteen neighbouring ranges the next node, and so on up to one root for each file.
Replicas with equal roots are equal; below a mismatching node only mismatching children are looked
at, down to the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from emporia.llm.frames import stored

#: Bytes of a leaf's range and children of a node, as powers of two.
LEAF_BITS = 16
FANOUT_BITS = 4


def warc_record(record_id: Column, url: Column, payload: Column) -> Column:
    """A WARC response record as bytes; null parts are empty."""
    body = F.coalesce(payload.cast("binary"), F.lit(bytearray()))
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:record:"),
                    F.coalesce(record_id.cast("string"), F.lit("")),
                    F.lit(">\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")), F.lit("\r\nContent-Length: "),
                    F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))


def record_hashes(records: DataFrame) -> DataFrame:
    """``file``, ``offset`` and ``digest`` of each record (``file``, ``offset``, ``content``); null content is a value of
    its own."""
    digest = F.sha2(F.concat(F.when(F.col("content").isNull(), F.lit("null")).otherwise(F.lit("")).cast("binary"),
                             F.coalesce(F.col("content"), F.lit(bytearray()))), 256)
    return records.select("file", "offset", digest.alias("digest"))


def _height(hashes: DataFrame) -> int:
    last = hashes.agg(F.max("offset")).first()[0] or 0
    return max(0, -(-(int(last).bit_length() - LEAF_BITS) // FANOUT_BITS))


def merkle_levels(hashes: DataFrame, height: int) -> list[DataFrame]:
    """``file``, ``node`` and ``hash`` of every level, leaves first, the roots last.  A node joins the hashes below it
    in order; a range of offsets bounds how many they are."""
    below = hashes.select("file", F.shiftright("offset", LEAF_BITS).alias("node"), F.col("offset").alias("place"),
                          F.col("digest").alias("hash"))
    levels = []
    for _ in range(height + 1):
        parts = F.sort_array(F.collect_list(F.struct("place", "hash")))
        joined = F.concat_ws(",", F.transform(parts, lambda p: F.concat_ws(":", p["place"].cast("string"), p["hash"])))
        levels.append(stored(below.groupBy("file", "node").agg(F.sha2(joined, 256).alias("hash")), "merkle"))
        below = levels[-1].select("file", F.shiftright("node", FANOUT_BITS).alias("node"), F.col("node").alias("place"), "hash")
    return levels


def audit_replicas(records: DataFrame, replica: DataFrame) -> DataFrame:
    """``file``, ``offset``, ``fault`` and both digests of every place at which ``replica`` departs from ``records``.

    Both hold ``file``, ``offset`` (long) and ``content`` (binary).  ``fault`` is ``missing`` or ``extra`` where
    only one side has a record too many, else ``altered``; repeated records count as often as they occur.
    Records without a file or an offset cannot be placed and take no part.
    """
    placed = [stored(record_hashes(r.where("file is not null and offset is not null")), "record-hashes") for r in (records, replica)]
    height = max(map(_height, placed))
    trees = [merkle_levels(h, height) for h in placed]
    suspects = None
    for level in range(height, -1, -1):
        left, right = (_below(t[level], suspects, F.shiftright("node", FANOUT_BITS)) for t in trees)
        both = left.join(right.withColumnRenamed("hash", "other"), ["file", "node"], "full")
        suspects = stored(both.where(~F.col("hash").eqNullSafe(F.col("other"))).select("file", "node"), "suspects")
    left, right = (_below(h, suspects, F.shiftright("offset", LEAF_BITS)) for h in placed)
    left, right = (side.groupBy("file", "offset", "digest").count() for side in (left, right))
    both = left.join(right.withColumnRenamed("count", "others"), ["file", "offset", "digest"], "full")
    more = F.coalesce("count", F.lit(0)) - F.coalesce("others", F.lit(0))
    surplus = both.select("file", "offset", "digest", more.alias("surplus")).where("surplus != 0")
    only = surplus.groupBy("file", "offset").agg(F.min(F.when(F.col("surplus") > 0, F.col("digest"))).alias("digest"),
                                                 F.min(F.when(F.col("surplus") < 0, F.col("digest"))).alias("replica_digest"))
    fault = F.when(F.col("replica_digest").isNull(), "missing").when(F.col("digest").isNull(), "extra").otherwise("altered")
    return only.select("file", "offset", fault.alias("fault"), "digest", "replica_digest")


def _below(rows: DataFrame, suspects: DataFrame | None, parent: Column) -> DataFrame:
    """The rows whose parent is a mismatching node; all of them at the roots."""
    if suspects is None:
        return rows
    parents = suspects.withColumnsRenamed({"file": "parent_file", "node": "parent"})
    return rows.join(parents, (rows["file"] == parents["parent_file"]) & (parent == parents["parent"]), "left_semi")
