"""Removing passages that an earlier document already holds, word by word.

A window is a run of consecutive words.  Whole windows of a large corpus are too many to group, so a
count-min sketch comes first: each window is represented by its anchor, the lowest-hashed short run
of words in it, which neighbouring windows share, and every partition counts its documents' anchors.
The merged counts can only be too high, so a window that occurs in two documents always passes;
those that pass are grouped exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F, types as T

from emporia.llm.frames import stored, text_bytes, unused, without

WINDOW_WORDS = 50
ANCHOR_WORDS = 20
#: Counters in each of the sketch's two rows.  More repeated anchors than that make the exact grouping
#: larger, never wrong.
COUNTERS = 1 << 28
#: An odd multiplier and its inverse modulo 2^64, for rolling hashes.
STEP = 0x9E3779B97F4A7C15
BACK = pow(STEP, -1, 1 << 64)
ROWS = ((0xC2B2AE3D27D4EB4F, 0), (0x165667B19E3779F9, COUNTERS))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(count - 1, base, np.uint64)], dtype=np.uint64)


def window_hashes(text: bytes, size: int = WINDOW_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of ``size`` words its anchor's hash, its own hash and a second, independent one."""
    words = text.split()
    if len(words) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    hashes = np.frombuffer(b"".join([xxhash.xxh3_128_digest(w) for w in words]), "<u8").reshape(-1, 2)
    forth, back = _powers(STEP, len(words)), _powers(BACK, len(words))

    def rolling(part: int) -> np.ndarray:
        return np.r_[np.uint64(0), np.cumsum(hashes[:, part] * forth, dtype=np.uint64)]

    def runs(sums: np.ndarray, width: int) -> np.ndarray:
        return (sums[width:] - sums[:-width]) * back[:len(sums) - width]

    sums = rolling(0)
    short = min(ANCHOR_WORDS, size)
    anchors, seen, span = runs(sums, short), 1, size - short + 1
    while seen < span:
        step = min(seen, span - seen)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        seen += step
    return anchors, runs(sums, size), runs(rolling(1), size)


def _cells(anchors: np.ndarray) -> list[np.ndarray]:
    """Each anchor's counter in both rows of the sketch."""
    shift = np.uint64(65 - COUNTERS.bit_length())
    return [((anchors ^ anchors >> np.uint64(31)) * np.uint64(factor) >> shift).astype(np.int64) + first for factor, first in ROWS]


def _repeated_cells(texts: DataFrame, size: int) -> np.ndarray:
    """A bitmap of the counters that count two documents or more."""
    def sketch(batches):
        for batch in batches:
            anchors = [np.unique(window_hashes(t.as_py(), size)[0]) for t in batch.column(0)]
            cells, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *_cells(np.concatenate(
                [np.zeros(0, np.uint64), *anchors]))]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts)], names=["cell", "n"])

    cells = texts.mapInArrow(sketch, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1")
    position = F.col("cell") + 1  # bitmap functions count from one
    blocks = (cells.groupBy(F.bitmap_bucket_number(position).alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(position)).alias("bits")).toPandas())
    bitmap = np.zeros(2 * COUNTERS // 8, np.uint8)
    for block, bits in zip(blocks["block"], blocks["bits"]):
        bitmap[(block - 1) * len(bits):block * len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap


def repeated_windows(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     size: int = WINDOW_WORDS) -> DataFrame:
    """``id_column``, ``text_key`` and ``starts``: the first word of each window of a document that also
    occurs in a document with a smaller id.  ``text_key`` tells rows apart that share an id."""
    content = unused(docs, "content")[0]
    rows = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_key"), text_bytes(text_column).alias(content))
    sketch = docs.sparkSession.sparkContext.broadcast(_repeated_cells(rows.select(content), size))
    schema = T.StructType([*rows.schema[:2], *(T.StructField(n, t) for n, t in (
        ("at", T.IntegerType()), ("window", T.LongType()), ("check", T.IntegerType())))])

    def candidates(batches):
        bitmap = sketch.value
        for batch in batches:
            for first in range(0, batch.num_rows, 64):
                owner, at, window, check = [], [], [], []
                for i, text in enumerate(batch.column(2).slice(first, 64)):
                    anchors, hashes, second = window_hashes(text.as_py(), size)
                    passes = np.ones(len(anchors), bool)
                    for cells in _cells(anchors):
                        passes &= (bitmap[cells >> 3] >> (cells & 7) & 1).astype(bool)
                    found = np.flatnonzero(passes)
                    owner.append(np.full(len(found), first + i))
                    at.append(found.astype(np.int32))
                    window.append(hashes[found].view(np.int64))
                    check.append((second[found] >> np.uint64(32)).astype(np.uint32).view(np.int32))
                owners = pa.array(np.concatenate(owner))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(owners), batch.column(1).take(owners), *(pa.array(np.concatenate(c)) for c in (at, window, check))],
                    names=schema.names)

    windows = rows.mapInArrow(candidates, schema)
    # Stored, so that the join shuffles both sides and can split a window that very many documents hold.
    firsts = stored(windows.groupBy("window", "check").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                    .where("first < last").drop("last"), "first-windows")
    return (windows.join(firsts, ["window", "check"]).where("id > first")
            .groupBy(F.col("id").alias(id_column), "text_key").agg(F.collect_set("at").alias("starts")))


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with the words left of each text, joined by single spaces, and with ``n_words`` and ``n_removed``.

    A word goes if it lies in a window of ``size`` words that also occurs in a document with a smaller id,
    whatever is removed there.  White space is ASCII's; a null text has no words.  Rows without an id keep
    all words and take none from others; neither do rows that share an id.
    """
    found = stored(repeated_windows(docs, id_column, text_column, size), "repeated-windows")
    key, starts, other_id, result = unused(docs, "text_key", "starts", "repeated_id", "result")
    found = found.select(F.col(id_column).alias(other_id), F.col("text_key").alias(key), F.col("starts").alias(starts))

    @F.arrow_udf("text binary, n_words long, n_removed long")
    def cut(texts: pa.Array, all_starts: pa.Array) -> pa.Array:
        kept, total, removed = [], [], []
        for text, at in zip(texts, all_starts):
            words = text.as_py().split()
            gone = 0
            total.append(len(words))
            if at.is_valid:
                edges = np.zeros(len(words) + 1, np.int64)
                begins = at.values.to_numpy()
                edges[begins] += 1
                edges[begins + size] -= 1
                stays = np.cumsum(edges[:-1]) == 0
                gone = len(words) - int(stays.sum())
                words = [w for w, s in zip(words, stays.tolist()) if s]
            kept.append(b" ".join(words))
            removed.append(gone)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                                          names=["text", "n_words", "n_removed"])

    joined = docs.join(found, (docs[id_column] == found[other_id]) & (F.xxhash64(docs[text_column]) == found[key]), "left")
    cleaned = joined.withColumn(result, cut(text_bytes(text_column), starts)).drop(other_id, key, starts)
    return without(cleaned, [c for c in ("n_words", "n_removed") if c != id_column]).withColumns(
        {text_column: F.col(result)["text"].cast("string"), "n_words": F.col(result)["n_words"],
         "n_removed": F.col(result)["n_removed"]}).drop(result)
