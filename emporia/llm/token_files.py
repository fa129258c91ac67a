"""Token files: frequency-ranked ids in a byte-aligned variable-length code.

The commonest id of the corpus gets rank 0, the next rank 1, and so on.  A rank takes one to four
bytes in ``data``; its length stands apart in ``control``, two bits for each id, so that numpy
decodes a document with one table lookup per four ids and no branches.

A folder of token files holds

* ``ranks``   one row per id that occurs: ``rank``, ``id``;
* ``tokens``  rows in ascending order of document id with the columns ``shard`` (a range of document
  ids), ``shard_start`` (token ids before the document in its shard), document id, ``n_tokens``,
  ``control`` and ``data``.  Its files lie in folders by shard and ``block`` (a part of a large shard),
  numbered so that the files in order of their paths hold the documents in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from emporia.llm.frames import text_bytes, unused
from emporia.llm.tokens import encoded

#: Bytes taken by each of the four ranks that a control byte describes.
CODE_LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1

#: Documents whose ids are counted and coded in one go.
DOCUMENTS_TOGETHER = 64


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit ranks."""
    (control,), (data,) = encode_documents(ranks, np.array([len(ranks)]))
    return control, data


def encode_documents(ranks: np.ndarray, counts: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Control and data bytes of each document.  ``ranks`` are the unsigned 32-bit ranks of all documents one after another,
    ``counts`` how many each has."""
    lengths = 1 + (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < lengths[:, None]].tobytes()
    ends = np.cumsum(counts)
    data_ends = np.r_[0, np.cumsum(lengths, dtype=np.int64)][ends].tolist()
    control_ends = np.cumsum(-(-counts // 4))  # each document starts a new control byte
    codes = np.zeros(int(control_ends[-1]) * 4 if len(counts) else 0, np.uint8)
    codes[np.arange(len(ranks)) + np.repeat(control_ends * 4 - -(-counts // 4) * 4 - ends + counts, counts)] = lengths - 1
    codes = codes.reshape(-1, 4)
    control = (codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6).tobytes()
    return _cut(control, control_ends.tolist()), _cut(data, data_ends)


def _cut(whole: bytes, ends: list[int]) -> list[bytes]:
    return [whole[start:end] for start, end in zip([0, *ends], ends)]


def decode_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ranks that ``encode_ranks`` stored."""
    lengths = CODE_LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    ranks = np.zeros((count, 4), np.uint8)
    ranks[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return ranks.view("<u4").reshape(-1)


def _together(column: pa.Array) -> Iterator[list[bytes]]:
    """The values of a column, as many at a time as numpy handles well."""
    for start in range(0, len(column), DOCUMENTS_TOGETHER):
        yield column.slice(start, DOCUMENTS_TOGETHER).to_pylist()


def rank_ids(tokens: DataFrame) -> DataFrame:
    """``rank`` and ``id`` of all ids in ``tokens.ids``, the commonest first, ties by id."""
    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in _together(batch.column(0)):
                some = np.bincount(np.frombuffer(b"".join(ids), "<u4"), minlength=len(total))
                some[:len(total)] += total
                total = some
        present = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(present), pa.array(total[present])], names=["id", "n"])

    counts = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    by_count = Window.orderBy(F.desc("n"), "id")  # one row per id of the vocabulary
    return counts.select((F.row_number().over(by_count) - 1).cast("long").alias("rank"), "id")


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, path: str, id_column: str = "doc_id",
                      text_column: str = "text") -> None:
    """Tokenise ``docs`` and store them in the folder ``path``; ``end_id`` follows each text.

    ``tokenizer_file`` must exist on every executor.  A null or empty text gives the end id alone.
    Null ids come first; rows that repeat an id stay separate.  The texts are put in order before they
    are tokenised, once; their ids wait in ``path``/ids until the ranks are known.
    """
    spark = docs.sparkSession
    content = unused(docs, "content")[0]
    ordered = (docs.select(id_column, text_bytes(text_column).alias(content))
               .repartitionByRange(id_column).sortWithinPartitions(id_column, content))
    placed = T.StructType([T.StructField("shard", T.IntegerType()), T.StructField("shard_start", T.LongType()),
                           ordered.schema[0], T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])

    def place(batches):
        shard, start = TaskContext.get().partitionId(), 0
        for owners, ids in encoded(batches, tokenizer_file, end_id):
            counts = np.array([len(i) // 4 for i in ids], np.int64)
            starts = start + np.cumsum(counts) - counts
            start += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(counts), shard, np.int32)), pa.array(starts), owners, pa.array(counts),
                 pa.array(ids, pa.binary())], names=placed.names)

    ordered.mapInArrow(place, placed).write.parquet(f"{path}/ids")
    # A block is what one task reads of a file of ids, so no two tasks write to the same folder.
    number = lambda c, digits: F.format_string(f"%0{digits}d", c)
    tokens = spark.read.parquet(f"{path}/ids").withColumns(
        {"block": number(F.col("_metadata.file_block_start"), 15), "shard": number(F.col("shard"), 6)})
    rank_ids(tokens).write.parquet(f"{path}/ranks")
    ranks = spark.read.parquet(f"{path}/ranks").toPandas()  # bounded by the vocabulary
    rank_of = np.zeros(int(ranks["id"].max()) + 1 if len(ranks) else 0, np.uint32)
    rank_of[ranks["id"]] = ranks["rank"]
    shared = spark.sparkContext.broadcast(rank_of)
    # Never null: Spark would replace nullable folder names, and sort the rows again by those alone.
    folders = [T.StructField(c, T.StringType(), False) for c in ("shard", "block")]
    coded = T.StructType([folders[0], *placed[1:4], T.StructField("control", T.BinaryType()), T.StructField("data", T.BinaryType()),
                          folders[1]])

    def encode(batches):
        for batch in batches:
            control, data = [], []
            for ids in _together(batch.column(4)):
                ranks = shared.value[np.frombuffer(b"".join(ids), "<u4")]
                for found, some in zip((control, data), encode_documents(ranks, np.array([len(i) // 4 for i in ids]))):
                    found += some
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(control, pa.binary()), pa.array(data, pa.binary()), batch.column(5)],
                names=coded.names)

    rows = tokens.mapInArrow(encode, coded).sortWithinPartitions("shard", "block", "shard_start")
    # Without documents there are no folders, and one empty file keeps the columns.
    rows.write.partitionBy(*(("shard", "block") if len(ranks) else ())).parquet(f"{path}/tokens")


def read_token_files(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """``id_column``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of every stored
    document, decoded from the files."""
    ranks = spark.read.parquet(f"{path}/ranks").toPandas()
    id_of = np.zeros(len(ranks), "<u4")
    id_of[ranks["rank"]] = ranks["id"]
    shared = spark.sparkContext.broadcast(id_of)
    stored = spark.read.parquet(f"{path}/tokens")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    shards = (stored.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
              .select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before")))
    rows = stored.join(F.broadcast(shards), "shard").select(
        id_column, (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "control", "data")
    schema = T.StructType([*rows.schema[:3], T.StructField("ids", T.BinaryType())])

    def decode(batches):
        for batch in batches:
            coded = zip(*(batch.column(i).to_pylist() for i in (3, 4, 2)))
            ids = [shared.value[decode_ranks(*c)].tobytes() for c in coded]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(ids, pa.binary())], names=schema.names)

    return rows.mapInArrow(decode, schema)
