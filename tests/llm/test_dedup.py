import random

import numpy as np
import pytest

from emporia.llm.components import components
from emporia.llm.exact_dedup import drop_exact_copies, mark_exact_copies
from emporia.llm.golay import codeword_indices
from emporia.llm.near_dedup import drop_near_copies, fingerprint, group_near_copies, link_fingerprints, matching_keys
from emporia.llm.passages import remove_repeated_passages


def test_exact_copies_keep_the_largest_id(odd_docs):
    found = {(r.doc_id, r.text): (r.keep_id, r.group_size, r.kept) for r in mark_exact_copies(odd_docs).collect()}
    assert found[(1, "a b c")] == (5, 4, False)
    assert found[(5, "a b c")] == (5, 4, True)
    assert found[(None, "a b c")] == (5, 4, False)
    assert found[(2, None)] == (3, 2, False) and found[(3, "")] == (3, 2, True)
    assert found[(6, "é   x")] == (6, 1, True)


def test_dropping_exact_copies_keeps_one_row_for_each_text(odd_docs):
    left = drop_exact_copies(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [3, 4, 5, 6, 7, 8]
    assert drop_exact_copies(odd_docs.limit(0)).count() == 0


def test_components_match_union_find(spark):
    rng = random.Random(3)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(35)] + [(i, i + 1) for i in range(100, 140)]
    root = {n: n for link in links for n in link if link[0] != link[1]}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        if a != b:
            root[find(a)] = find(b)
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert set(found) == set(root)
    assert all((found[a] == found[b]) == (find(a) == find(b)) for a in root for b in root)


def test_near_words_share_a_codeword():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 300)
    for flips in (0, 1, 2):
        other = words.copy()
        for row in range(len(words)):
            for bit in rng.choice(23, flips, replace=False):
                other[row] ^= 1 << int(bit)
        (a, used_a), (b, used_b) = codeword_indices(words), codeword_indices(other)
        assert all(set(x[u]) & set(y[v]) for x, u, y, v in zip(a, used_a, b, used_b))


def test_fingerprints_up_to_four_bits_apart_share_a_key():
    rng = random.Random(5)
    for _ in range(200):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randint(0, 4)):
            b ^= 1 << bit
        keys, owners = matching_keys(np.array([a, b], np.uint64))
        assert set(keys[owners == 0]) & set(keys[owners == 1])


def test_links_match_all_pairs(spark):
    rng = random.Random(9)
    prints = [rng.getrandbits(63) for _ in range(15)]
    for _ in range(150):
        value = rng.choice(prints)
        for bit in rng.sample(range(63), rng.randint(1, 5)):
            value ^= 1 << bit
        prints.append(value)
    prints = sorted(set(prints))
    root = {p: p for p in prints}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if (a ^ b).bit_count() <= 4:
                root[find(a)] = find(b)
    found = {p: p for p in prints}
    found |= {r.node: r.component for r in link_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long")).collect()}
    assert all((found[a] == found[b]) == (find(a) == find(b)) for a in prints for b in prints)


def test_near_copies_of_odd_texts(odd_docs):
    assert fingerprint(b"") == 0 == fingerprint(b" \t")
    assert fingerprint(b"A b  C") == fingerprint(b"a b c") != 0
    groups = {(r.doc_id, r.component_id) for r in group_near_copies(odd_docs).collect()}
    assert {(1, 1), (5, 1), (None, 1), (2, 2), (3, 2), (4, 2), (6, 6), (7, 7), (8, 8)} == groups
    left = drop_near_copies(odd_docs)
    assert left.columns == odd_docs.columns
    assert {r.doc_id for r in left.collect()} == {None, 1, 2, 6, 7, 8}
    assert group_near_copies(odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [5, 50])
def test_repeated_passages_match_brute_force(spark, size):
    rng = random.Random(size)
    shared = [[f"s{rng.randrange(40)}" for _ in range(size * 2)] for _ in range(3)]
    docs = []
    for i in range(40):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(size * 3))]
        if i % 2:
            part = rng.choice(shared)
            at, first = rng.randrange(len(words) + 1), rng.randrange(size)
            words[at:at] = part[first:first + rng.randrange(size - 1, size * 2)]
        docs.append((i, words))
    first_in = {}
    for i, words in docs:
        for at in range(len(words) - size + 1):
            first_in.setdefault(tuple(words[at:at + size]), i)
    expected = {}
    for i, words in docs:
        gone = {at + k for at in range(len(words) - size + 1) if first_in[tuple(words[at:at + size])] < i for k in range(size)}
        expected[i] = (" ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone))
    assert any(gone for _, _, gone in expected.values())
    rows = spark.createDataFrame([(i, "\n ".join(words)) for i, words in docs], "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeated_passages(rows, size=size).collect()}
    assert found == expected


def test_repeated_passages_of_odd_texts(odd_docs):
    left = remove_repeated_passages(odd_docs)
    rows = {(r.doc_id, r.text[:5]): (r.n_words, r.n_removed) for r in left.collect()}
    assert rows[(7, "word ")] == (30_000, 0) and rows[(2, "")] == (0, 0) and rows[(None, "a b c")] == (3, 0)
    assert left.count() == odd_docs.count() and "score" in left.columns
    assert remove_repeated_passages(odd_docs.limit(0)).count() == 0
