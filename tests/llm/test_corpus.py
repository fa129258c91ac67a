import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emporia.llm import fixity, mixing, packing, quality, sharding, token_files, tokens, vector_search
from emporia.llm.hilbert import hilbert_index


def whole_ids(path, text, end):
    tokenizer = Tokenizer.from_file(path)
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_words_give_the_tokenizer_s_ids(tokenizers_dir, monkeypatch, name):
    """Made-up texts with names of special tokens, odd spaces and more words than the cache holds."""
    monkeypatch.setattr(tokens, "CACHE_BYTES", 5000)
    rng = random.Random(1)
    texts = ["a <|endoftext|> b", "a<|endoftext|>b", "<|ENDOFTEXT|>", "", " ", "a  b", " a\tb \x01 c", "Zürich,\nno 1!\n", "\u00a0 x\u3000", "😀 ok"]
    texts += [" ".join(f"{rng.choice('Aéb')}{rng.randrange(300)}" for _ in range(50)) for _ in range(200)]
    cache = tokens.WordCache(f"{tokenizers_dir}/{name}")
    found = [np.frombuffer(ids, "<u4").tolist() for ids in cache.encode([t.encode() for t in texts])]
    whole = Tokenizer.from_file(f"{tokenizers_dir}/{name}")
    assert found == [whole.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(cache.known) < 900


def test_rank_code_round_trip():
    ranks = np.array([0, 255, 256, 65_535, 65_536, 1 << 24, (1 << 32) - 1], np.uint32)
    for count in range(len(ranks) + 1):
        control, data = token_files.encode_ranks(ranks[:count])
        assert token_files.decode_ranks(control, data, count).tolist() == ranks[:count].tolist()


def test_documents_are_coded_one_by_one():
    ranks = np.array([7, 255, 256, 65_535, 65_536, 1 << 24, (1 << 32) - 1, 3, 300], np.uint32)
    counts = np.array([0, 5, 0, 1, 3, 0])
    controls, datas = token_files.encode_documents(ranks, counts)
    found = [token_files.decode_ranks(*c).tolist() for c in zip(controls, datas, counts)]
    assert found == [[], ranks[:5].tolist(), [], ranks[5:6].tolist(), ranks[6:].tolist(), []]


def test_marks_cost_no_new_encoding(tokenizers_dir, monkeypatch):
    """Made-up words: what stands before final marks is encoded once, whatever marks follow."""
    cache = tokens.WordCache(f"{tokenizers_dir}/word_bpe_49k.json")
    encoded, together = [], cache._together
    monkeypatch.setattr(cache, "_together", lambda texts, *more: encoded.extend(texts) or together(texts, *more))
    texts = ["zorble zorble, zorble... 'zorble' it's' \u00e9t\u00e9, a\u0301! 7) x-- \u2014. (zorble", "zorble! vim, $$$ vim$$$ \U0001f600! \u4e94."]
    for text in texts:
        assert next(cache.encode([text.encode()])) == cache._whole(text)
    assert encoded.count("zorble") == 1 and encoded.count("vim") == 1 and not {"zorble,", "zorble!", "vim$$$"} & set(encoded)


def test_token_files_round_trip(spark, odd_docs, tokenizers_dir, tmp_path):
    path = f"{tokenizers_dir}/word_bpe_49k.json"
    token_files.write_token_files(odd_docs, path, 1, str(tmp_path / "files"))
    found = token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, 1, 2, 3, 4, 5, 5, 6, 7, 8]
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    start = 0
    for row in found:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == whole_ids(path, texts[row.doc_id], 1)
        assert (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)


def test_token_files_hold_documents_in_order(spark, tokenizers_dir, tmp_path):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.expr("repeat(concat(id, ' '), int(1 + id * 7919 % 500))").alias("text"))
    # Several shards, whose files are read in order of size.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        token_files.write_token_files(docs.repartition(3), f"{tokenizers_dir}/word_bpe_49k.json", 1, str(tmp_path / "files"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted((tmp_path / "files/tokens").rglob("*.parquet"))
    assert [i for f in files for i in pq.ParquetFile(f).read(["doc_id"])["doc_id"].to_pylist()] == list(range(3000))
    token_files.write_token_files(docs.limit(0), f"{tokenizers_dir}/word_bpe_49k.json", 1, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_packing_covers_every_id_once(odd_docs, tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = packing.pack(packing.cut(docs, path, end_id=0)).collect()
    for doc in docs.collect():
        own = sorted((p.start, p.ids) for p in pieces if p.doc_id == doc.doc_id)
        assert np.frombuffer(b"".join(ids for _, ids in own), "<u4").tolist() == whole_ids(path, doc.text, 0)
    sequences = {}
    for piece in pieces:
        sequences.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024


def test_differencing_balances_windows():
    sizes = np.random.default_rng(2).integers(1, 257, 1000)
    windows = packing.fill_windows(sizes, 1024)
    sums = np.bincount(windows, sizes)
    assert sums.max() <= 1024 and len(sums) <= math.ceil(sizes.sum() / 1024) + 3


def test_growing_by_a_shard_moves_rows_only_there(spark):
    tree = sharding.uniform_tree(2, 3, 4)
    docs = spark.range(5000).select(F.col("id").alias("doc_id")).unionByName(spark.createDataFrame([(None,), (3,)], "doc_id long"))
    grown = sharding.assign_shards(sharding.assign_shards(docs, tree), sharding.with_new_region(tree), shard_column="grown")
    rows = sharding.number_slots(grown).collect()
    assert len(rows) == 5002 and {r.shard for r in rows} == set(range(24))
    assert all(r.grown in (r.shard, 24) for r in rows) and any(r.grown == 24 for r in rows)
    for shard in range(24):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_quality_of_held_out_texts(spark, odd_docs):
    """Made-up good texts are sentences, bad ones lists of prices."""
    rng = random.Random(4)
    words = ["river", "morning", "quiet", "the", "walked", "under", "old", "bridge", "and", "sang", "of", "winter"]

    def text(good):
        some = [rng.choice(words) for _ in range(60)]
        return " ".join(some) + "." if good else " | ".join(f"{w}$$$ {rng.randrange(99)}" for w in some)

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(None, 1), (9999, 0), (5, None)], "doc_id long, quality int")
    model = quality.fit(docs, labels.where("doc_id % 4 != 0"))
    scored = quality.with_quality(docs.where("doc_id % 4 = 0"), model).join(labels, "doc_id").where("quality is not null").collect()
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in scored]) > 0.95
    odd = quality.with_quality(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert quality.with_quality(odd_docs, quality.fit(docs, labels.limit(0))).count() == odd_docs.count()


def test_shortages_go_to_siblings_first():
    sizes = {("web", "a"): 10, ("web", "b"): 1000, ("books", "c"): 1000}
    found = mixing.budgets(sizes, 400, weight=lambda path, tokens: 1, most_epochs=1)
    assert found == {("web", "a"): 10, ("web", "b"): 190, ("books", "c"): 200}
    sizes[("web", "b")] = 50
    found = mixing.budgets(sizes, 400, weight=lambda path, tokens: 1, most_epochs=1)
    assert found == {("web", "a"): 10, ("web", "b"): 50, ("books", "c"): 340}


def test_mixture_meets_its_budgets(spark):
    rows = [(i, "big" if i % 10 else None, 10) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, tokens int")
    equal = mixing.mix(docs, {"source": F.col("source")}, F.col("tokens"), total=10_000, weight=lambda path, tokens: 1, most_epochs=4)
    found = {r.source: (r.n, r.ids) for r in equal.groupBy("source").agg(F.count("*").alias("n"), F.count_distinct("doc_id").alias("ids")).collect()}
    assert found == {"big": (500, 500), None: (500, 300)}


def test_mixture_takes_documents_longer_than_their_budget(spark):
    rows = [(0, "long", 1_000_000)] + [(1 + i, f"short{i % 10}", 1000) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, tokens int")
    sizes = {(s,): 1_000_000 if s == "long" else 100_000 for s in {r[1] for r in rows}}
    budgets = mixing.budgets(sizes, 2_000_000)
    mixed = mixing.mix(docs, {"source": F.col("source")}, F.col("tokens"))
    found = {r.source: r.tokens for r in mixed.groupBy("source").agg(F.sum("tokens").alias("tokens")).collect()}
    assert budgets["long",] < 1_000_000 == found.pop("long")
    assert len(found) == 10 and all(0 <= tokens - budgets[source,] < 1000 for source, tokens in found.items())


def test_mixing_odd_rows(odd_docs):
    levels = {"score": F.col("score")}
    mixed = mixing.mix(odd_docs, levels, F.octet_length("text"), most_epochs=1)
    assert mixed.count() == odd_docs.count() and set(mixed.columns) == set(odd_docs.columns)
    assert mixing.mix(odd_docs.limit(0), levels, F.octet_length("text")).count() == 0


def test_hilbert_curve_visits_neighbours():
    cells = np.array(np.meshgrid(*[np.arange(8)] * 3)).reshape(3, -1).T
    index = hilbert_index(cells, 3)
    assert sorted(index) == list(range(512))
    steps = np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1)
    assert (steps == 1).all()


def test_nearest_neighbours_recall(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[700:900] = vectors[700]
    odd = [(None, [1.0] * 16), (5000, None), (5001, [0.0] * 16), (5100, [float("nan")] * 16), (5200, [None] * 16), (5300, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect()
    hits = 0
    exact = vectors.astype(float)
    for query in range(0, 1500, 50):
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(1500), distance)) if i != query][:10]
        own = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r for r, _, _ in own] == list(range(1, 11))
        assert np.allclose([s for _, _, s in own], distance[[i for _, i, _ in own]])
        hits += len(set(order) & {i for _, i, _ in own})
    assert len(found) == 300 and hits >= 270
    assert vector_search.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
    for rows, neighbours in ((4, 3), (11, 10), (30, 10)):
        few = table.where(F.col("vec_id") < rows)
        twice = vector_search.nearest_neighbours(few.unionByName(few), F.col("vec_id") == 0).collect()
        nearest = np.lexsort((np.arange(rows), np.sqrt(((exact[:rows] - exact[0]) ** 2).sum(1))))
        assert [r.vec_id for r in sorted(twice, key=lambda r: r["rank"])] == [i for i in nearest if i != 0][:neighbours]


def test_one_long_vector_does_not_hide_neighbours(spark):
    rng = np.random.default_rng(8)
    vectors = np.repeat(rng.normal(size=(150, 16)), 10, axis=0) + rng.normal(size=(1500, 16)) / 1000
    vectors[1499] *= 1e9
    order = rng.permutation(1500)
    table = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(order, vectors)], "vec_id long, embedding array<double>")
    cluster = dict(zip(order.tolist(), range(1500)))
    found = vector_search.nearest_neighbours(table, F.col("vec_id") % 10 == 0, k=9, settings=vector_search.SearchSettings(ranges=30)).collect()
    assert sum(cluster[r.query_id] // 10 == cluster[r.vec_id] // 10 for r in found) > 0.9 * 150 * 9


@pytest.mark.parametrize("file_bytes", [1 << 10, 1 << 22])
def test_audit_finds_exactly_the_faults(spark, file_bytes):
    def record(file, i, content):
        return file, i * file_bytes // 100, content

    left = [record(f, i, bytes([i])) for f in ("a", "b") for i in range(100)] + [record("a", 3, bytes([3])), record("c", 0, None), (None, 1, b"x")]
    right = [r for r in left if r != record("a", 7, bytes([7]))]
    right.remove(record("a", 3, bytes([3])))
    right[right.index(record("b", 50, bytes([50])))] = record("b", 50, b"damaged")
    right.append(record("d", 2, b""))
    schema = "file string, offset long, content binary"
    found = fixity.audit_replicas(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema)).collect()
    place = lambda i: i * file_bytes // 100
    assert sorted((r.file, r.offset, r.fault) for r in found) == [
        ("a", place(3), "missing"), ("a", place(7), "missing"), ("b", place(50), "altered"), ("d", place(2), "extra")]
    same = spark.createDataFrame(left, schema)
    assert fixity.audit_replicas(same, same).count() == 0
    assert fixity.audit_replicas(same.limit(0), same.limit(0)).count() == 0
