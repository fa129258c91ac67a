import random
from hashlib import sha256

from pyspark.sql import functions as F

from emporia.llm import jobs, manifest


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    """The root, and every leaf's siblings on each level as (before, after)."""
    proofs, level, members = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(level) > 1:
        above, groups = [], []
        for at in range(0, len(level), 16):
            run = level[at:at + 16]
            for k, nodes in enumerate(members[at:at + 16]):
                for i in nodes:
                    proofs[i].append(("".join(run[:k]), "".join(run[k + 1:])))
            above.append(H(*run))
            groups.append([i for nodes in members[at:at + 16] for i in nodes])
        level, members = above, groups
    return level[0], proofs


def expected(rows, leaf):
    """Subroot, root and proof for every row (doc_id first, source second)."""
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        ordered = sorted(by_source[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[name] = ordered, *tree([leaf(r) for r in ordered])
    root, upper = tree([trees[name][1] for name in names])
    return root, [(row, trees[name][1], proof + upper[i]) for i, name in enumerate(names)
                  for row, proof in zip(trees[name][0], trees[name][2])]


def made_up_documents():
    rng = random.Random(3)
    sizes = {"big": 300, "run": 16, "longer": 17, "one": 1, None: 40, "": 2, "é": 5} | {f"s{i}": 1 for i in range(12)}
    ids = iter(rng.sample(range(10_000), 2000))
    rows = [(next(ids), source, "en", 3, rng.choice(["Some Text", "lower", "É only", "", None])) for source, n in sizes.items() for _ in range(n)]
    rng.shuffle(rows)
    return rows


def test_manifest_matches_brute_force(spark):
    rows = made_up_documents() + [(None, "big", None, None, "x"), (None, "big", None, None, "x")]
    leaf = lambda r: leaf_of(r[0], r[4])
    docs = spark.createDataFrame(rows, "doc_id long, source string, size string, n_chars long, proof string")
    listed = manifest.manifest(docs.repartition(5).withColumn("leaf", manifest.digest(F.col("doc_id"), F.col("proof"))), "leaf", "source", "doc_id")
    assert listed.columns == ["doc_id", "source", "size", "n_chars", "leaf", "subroot", "root", "proof"]
    found = listed.withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    root, all_rows = expected(rows, leaf)
    assert {r.root for r in found} == {r.folded for r in found} == {root}
    key = lambda leaf, subroot, proof: (leaf, subroot, tuple(map(tuple, proof)))
    assert sorted(key(r.leaf, r.subroot, r.proof) for r in found) == sorted(key(leaf(r), s, p) for r, s, p in all_rows)


def test_manifest_of_few_rows(spark):
    docs = spark.createDataFrame([(1, "a", "x")], "doc_id long, source string, leaf string")
    assert [(r.subroot, r.root, r.proof) for r in manifest.manifest(docs, "leaf", "source", "doc_id").collect()] == [("x", "x", [])]
    assert manifest.manifest(docs.limit(0), "leaf", "source", "doc_id").count() == 0


def test_audit_finds_tampered_documents(spark, tmp_path):
    from zlib import crc32
    rows = made_up_documents()
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    root, all_rows = expected(rows, lambda r: leaf_of(r[0], r[1], r[2], r[3], r[4]))
    found = {r.doc_id: r for r in jobs.manifest_audit(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for row, subroot, proof in all_rows:
        text = row[4]
        if crc32(str(row[0]).encode()) % 5 == 0 and text is not None:
            text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        folded = leaf_of(*row[:4], text)
        for left, right in proof:
            folded = H(left, folded, right)
        got = found[row[0]]
        assert (got.leaf, got.subroot, got.root, got.proof_sha256, got.folded_root, got.verified) == (
            leaf_of(*row), subroot, root, H(*(s for step in proof for s in step)), folded, folded == root)
    assert 0 < sum(not r.verified for r in found.values()) < len(rows) / 3
