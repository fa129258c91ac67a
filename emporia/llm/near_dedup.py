"""Near-duplicate texts by SimHash fingerprints, matched with Golay codewords.

A 64-bit fingerprint is cut into three segments of at most 23 bits.  If two fingerprints differ in
at most four bits, then either one segment is equal and another differs in at most two bits, or no
segment is equal, two differ in one bit each, so half of each is equal, and the third differs in at
most two bits.  Each key therefore joins equal bits of one or two segments with a codeword near
another segment, and any two such fingerprints share a key.  Candidates are verified bit by bit.
"""

from __future__ import annotations

from itertools import combinations, permutations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F, types as T

from emporia.llm.components import components
from emporia.llm.frames import marked, repeated_keys, stored, text_bytes, unused
from emporia.llm.golay import codeword_indices

SHINGLE_WORDS = 4
MOST_BITS = 4
#: First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, repeats included.  A bit is set if it is set in more than
    half of the shingles' hashes (XXH64, seed 42).  A-Z count as a-z; white space is ASCII's."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.r_[0, ends[:-shingle_words]].tolist()
    ends = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(starts, ends)], ">u8")
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[first:first + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id_column`` and ``fingerprint`` (a signed 64-bit integer) of every row.  Null and blank texts have
    fingerprint zero; a text of fewer words than a shingle is one shingle."""
    rows = docs.select(id_column, text_bytes(text_column).alias(unused(docs, "content")[0]))
    schema = T.StructType([rows.schema[0], T.StructField("fingerprint", T.LongType())])

    def run(batches):
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=schema.names)

    return rows.mapInArrow(run, schema)


def matching_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of unsigned fingerprints and the position of each key's fingerprint."""
    parts = [(prints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    halves = [(p & 0x7FF, p >> 11) for p in parts]
    near = [codeword_indices(p) for p in parts]
    exact_and_near = [(parts[i], j) for i, j in permutations(range(3), 2)]
    for i, j in combinations(range(3), 2):
        exact_and_near += [(a | b << 11, 3 - i - j) for a, b in product(halves[i], halves[j])]
    keys, owners = [], []
    for family, (exact, segment) in enumerate(exact_and_near):
        indices, used = near[segment]
        keys.append((family << 34 | exact[:, None] << 12 | indices)[used])
        owners.append(np.nonzero(used)[0])
    return np.concatenate(keys), np.concatenate(owners)


def _keys(prints: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 2048):
                some = batch.column(0).slice(first, 2048).to_numpy()
                keys, owners = matching_keys(some.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(some[owners])], names=["key", "fingerprint"])

    return prints.select("fingerprint").mapInArrow(run, "key long, fingerprint long")


def _near(a: str, b: str, most_bits: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= most_bits


def link_fingerprints(distinct: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """``node`` and ``component`` of the ``fingerprint`` values that links join to others.

    Fingerprints that share a key are first compared with one of their number, its hub.  Most groups
    are one component after that; only those outside their hub's component are compared with the
    rest, so that a large group of near copies never meets itself pair by pair.
    """
    if most_bits > MOST_BITS:
        raise ValueError(f"keys find fingerprints that differ in at most {MOST_BITS} bits")
    keys = _keys(distinct)
    flag = "shared"
    shared = marked(keys, repeated_keys(keys, F.col("key")), F.col("key"), flag).where(flag).drop(flag)
    hubs = shared.groupBy("key").agg(F.min("fingerprint").alias("hub"), F.max("fingerprint").alias("last"))
    hubs = stored(hubs.where("hub < last").drop("last"), "hubs")
    members = stored(shared.join(hubs, "key"), "members")
    found = components(members.where(_near("fingerprint", "hub", most_bits)).select("fingerprint", "hub"))

    for column in ("fingerprint", "hub"):
        labels = found.select(F.col("node").alias(column), F.col("component").alias(f"{column}_component"))
        members = members.join(labels, column, "left").withColumn(
            f"{column}_component", F.coalesce(f"{column}_component", column))
    members = stored(members.select("key", "fingerprint", F.col("fingerprint_component").alias("component"),
                                    "hub_component"), "members")
    outside = members.where("component != hub_component").select(
        "key", F.col("fingerprint").alias("other"), F.col("component").alias("other_component"))
    rest = (outside.join(members, "key")
            .where((F.col("component") != F.col("other_component")) & _near("fingerprint", "other", most_bits))
            .select("component", "other_component"))
    merged = components(rest)
    moved = merged.select(F.col("node").alias("component"), F.col("component").alias("moved"))
    return (found.join(moved, "component", "left").select("node", F.coalesce("moved", "component").alias("component"))
            .unionByName(merged).distinct())


def group_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``id_column``, ``fingerprint`` and ``component_id`` of every row: the smallest id that chains of
    fingerprints differing in at most ``most_bits`` bits lead to.  Null ids are passed over; a group
    without any other has a null ``component_id``."""
    prints = fingerprints(docs, id_column, text_column, shingle_words)
    prints = stored(prints, "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(id_column).alias("component_id")), "fingerprints")
    labels = link_fingerprints(distinct, most_bits).withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(labels, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = labelled.groupBy("component").agg(F.min("component_id").alias("component_id"))
    classes = stored(labelled.drop("component_id").join(smallest, "component").drop("component"), "classes")
    return prints.join(classes, "fingerprint").select(id_column, "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id.  Rows that
    repeat an id are one document; a row without an id always stays."""
    groups = group_near_copies(docs, id_column, text_column, shingle_words, most_bits)
    stays = F.max(F.col(id_column) == F.col("component_id"))
    dropped = groups.groupBy(id_column).agg(stays.alias("stays")).where("not stays").select(id_column)
    return docs.join(dropped, id_column, "left_anti").select(*docs.columns)
