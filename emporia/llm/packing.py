"""Packing tokenised documents into training sequences by Karmarkar-Karp differencing.

Documents are cut into whole sequences and a rest; rests are cut into pieces of at most a
quarter sequence.  Each task packs its own pieces, about a thousand at a time, into
near-equal windows, so nothing is shuffled and memory stays bounded.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, types as T

from emporia.llm.frames import text_bytes, unused, without
from emporia.llm.tokens import encoded

SEQUENCE_TOKENS = 1024
#: Pieces that are partitioned into windows together.
BLOCK_PIECES = 1024


def difference(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each size, such that the windows' sums are nearly equal.

    Every size starts as a partition with one filled window.  The two partitions with the largest
    spread merge, the fullest window of one with the emptiest of the other, until one is left.
    """
    count = len(sizes)
    heap = [(-size, i) for i, size in enumerate(sizes.tolist())]
    heapq.heapify(heap)
    sums: dict[int, np.ndarray] = {}
    merges = []

    def take() -> tuple[int, np.ndarray]:
        part = heapq.heappop(heap)[1]
        if part < count:
            alone = np.zeros(windows, np.int64)
            alone[0] = sizes[part]
            return part, alone
        return part, sums.pop(part)

    while len(heap) > 1:
        (a, fullest_first), (b, other) = take(), take()
        merged = fullest_first + other[::-1]
        order = np.argsort(-merged, kind="stable")
        merged = merged[order]
        merges.append((a, b, order))
        part = count + len(merges) - 1
        sums[part] = merged
        heapq.heappush(heap, (int(merged[-1] - merged[0]), part))

    found = np.zeros(count, np.int64)
    windows_of = {heap[0][1]: np.arange(windows)} if heap else {}
    for part in range(count + len(merges) - 1, count - 1, -1):
        a, b, order = merges[part - count]
        before = np.empty(windows, np.int64)
        before[order] = windows_of.pop(part)
        windows_of |= {a: before, b: before[::-1]}
    for part, its_windows in windows_of.items():
        found[part] = its_windows[0]
    return found


def fill_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each size, with as few windows as differencing can keep within ``capacity``:
    their number starts at what the sum needs and rises whenever a window overflows."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        found = difference(sizes, windows)
        if np.bincount(found, sizes, windows).max(initial=0) <= capacity:
            return found
        windows += 1


def cut(docs: DataFrame, tokenizer_file: str, end_id: int, id_column: str = "doc_id", text_column: str = "text",
        capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces (``id_column``, ``start``, ``length``, ``ids``, ``doc_tokens``) of the tokenised texts of ``docs``.

    Each text's ids are followed by ``end_id``, so that null and empty texts have one piece too.  Each id
    lies in exactly one piece.
    """
    rows = docs.select(id_column, text_bytes(text_column).alias(unused(docs, "content")[0]))
    schema = T.StructType([rows.schema[0], *(T.StructField(n, t) for n, t in (
        ("start", T.LongType()), ("length", T.LongType()), ("ids", T.BinaryType()), ("doc_tokens", T.LongType())))])

    def run(batches):
        for owners, docs_ids in encoded(batches, tokenizer_file, end_id):
            owner, start, length, ids, total = [], [], [], [], []
            for i, doc in enumerate(docs_ids):
                tokens, at = len(doc) // 4, 0
                while at < tokens:
                    size = capacity if tokens - at >= capacity else min(capacity // 4, tokens - at)
                    owner.append(i)
                    start.append(at)
                    length.append(size)
                    ids.append(doc[at * 4:(at + size) * 4])
                    total.append(tokens)
                    at += size
            yield pa.RecordBatch.from_arrays(
                [owners.take(pa.array(owner, pa.int64())), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(ids, pa.binary()), pa.array(total, pa.int64())],
                names=schema.names)

    return rows.mapInArrow(run, schema)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """All pieces with ``sequence_id`` and ``offset``, their place in that sequence.

    ``length`` must lie between 1 and ``capacity``.  Pieces of a sequence follow each other without
    gaps; what is missing to ``capacity`` at its end is padding.  Sequence ids are unique, but
    not consecutive: the task's number stands in their upper half.  An empty table gives none.
    """
    pieces = without(pieces, ["sequence_id", "offset"])
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    at = pieces.columns.index("length")

    def place(table: pa.Table, first: int) -> tuple[list[pa.RecordBatch], int]:
        sizes = table.column(at).to_numpy()
        window = fill_windows(sizes, capacity)
        order = np.argsort(window, kind="stable")
        sizes, window = sizes[order], window[order]
        ends = np.cumsum(sizes)
        opens = np.r_[True, window[1:] != window[:-1]]
        offset = ends - sizes - np.repeat((ends - sizes)[opens], np.diff(np.r_[np.flatnonzero(opens), len(sizes)]))
        placed = pa.Table.from_arrays([*table.take(pa.array(order)).columns, pa.array(first + window), pa.array(offset)],
                                      names=schema.names)
        return placed.combine_chunks().to_batches(), first + int(window.max()) + 1

    def run(batches):
        sequence = TaskContext.get().partitionId() << 32
        waiting: list[pa.RecordBatch] = []
        count = 0
        for batch in batches:
            whole = batch.column(at).to_numpy() == capacity
            full = batch.filter(pa.array(whole))
            if full.num_rows:
                ids = np.arange(sequence, sequence + full.num_rows)
                sequence += full.num_rows
                yield pa.RecordBatch.from_arrays([*full.columns, pa.array(ids), pa.array(np.zeros(len(ids), np.int64))],
                                                 names=schema.names)
            waiting.append(batch.filter(pa.array(~whole)))
            count += waiting[-1].num_rows
            if count >= BLOCK_PIECES:
                table = pa.Table.from_batches(waiting)
                while table.num_rows >= BLOCK_PIECES:
                    placed, sequence = place(table.slice(0, BLOCK_PIECES), sequence)
                    yield from placed
                    table = table.slice(BLOCK_PIECES)
                waiting, count = table.to_batches(), table.num_rows
        if count:
            yield from place(pa.Table.from_batches(waiting), sequence)[0]

    return pieces.mapInArrow(run, schema)
