import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from filingscope.llm import bag_minhash, exact_copies, golomb
from filingscope.llm.components import components


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_golomb_round_trip():
    rng = np.random.default_rng(0)
    for n, bits in ((0, 3), (1, 1), (500, 7), (500, 40)):
        values = np.sort(rng.integers(0, 2**47, n).astype(np.uint64) >> np.uint64(40 - bits))
        assert (golomb.decode(*golomb.encode(values, bits), n, bits) == values).all()


@pytest.mark.parametrize("name", ["documents", "odd_documents", "no_documents"])
def test_exact_copies_match_grouped_texts(request, name):
    docs = request.getfixturevalue(name)
    rows = docs.select("doc_id", "text").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[plain(r.text)].append(r.doc_id)
    want = Counter()
    for r in rows:
        ids = groups[plain(r.text)]
        keep = min((i for i in ids if i is not None), default=None)
        want[r.doc_id, keep, len(ids), r.doc_id == keep, hashlib.sha256(plain(r.text).encode()).hexdigest()] += 1
    assert Counter(map(tuple, exact_copies.exact_copies(docs, owners=3).collect())) == want


def test_only_copies_go(odd_documents):
    left = exact_copies.without_exact_copies(odd_documents)
    assert left.columns == odd_documents.columns
    assert Counter(r.doc_id for r in left.collect()) == Counter([1, 3, 5, 6, 7, 8, None, 9])


def test_a_copy_takes_no_other_text_of_its_id_along(spark):
    docs = spark.createDataFrame([(1, "same"), (2, "same"), (2, "other"), (None, "same"), (None, "x"), (None, "x")], "doc_id long, text string")
    assert Counter(map(tuple, exact_copies.without_exact_copies(docs).collect())) == Counter([(1, "same"), (2, "other"), (None, "x")])


def weighted_jaccard(a, b):
    a, b = Counter(a), Counter(b)
    return sum((a & b).values()) / sum((a | b).values())


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    shared = np.repeat(rng.integers(0, 2**32, 300).astype(np.uint32), rng.integers(1, 20, 300))
    a = np.concatenate([shared, rng.integers(0, 2**32, 600).astype(np.uint32)])
    b = np.concatenate([shared[::2], rng.integers(0, 2**32, 100).astype(np.uint32)])
    one, none, other = bag_minhash.signatures([np.sort(a), a[:0], np.sort(b)], slots=4096)
    assert len(set(none)) == 1
    assert abs((one == other).mean() - weighted_jaccard(a.tolist(), b.tolist())) < 0.03
    assert bag_minhash.overlap(np.sort(a), np.sort(b)) == pytest.approx(weighted_jaccard(a.tolist(), b.tolist()))


def linked_groups(texts):
    """The smallest id that links of 0.8 and more reach from each text, by comparing all pairs."""
    shingles = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        width = min(5, len(words))
        shingles[i] = Counter(tuple(words[j:j + width]) for j in range(len(words) - width + 1)) if words else Counter()
    root = {i: i for i in shingles}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(sorted(shingles), 2):
        a, b = shingles[i], shingles[j]
        if a and b and 0.8 * max(a.total(), b.total()) <= min(a.total(), b.total()) and weighted_jaccard(a, b) >= 0.8:
            x, y = sorted((find(i), find(j)))
            root[y] = x
    return {i: find(i) for i in shingles}


def test_near_copies_match_all_pairs(documents):
    want = linked_groups({r.doc_id: r.text for r in documents.collect()})
    got = {r.doc_id: r.group_id for r in bag_minhash.near_copies(documents).collect()}
    assert got == want
    assert len(set(got.values())) < len(got)


def test_near_copies_among_many_variants(spark):
    """Made-up variants of one text at all distances, some of them changed further or cut."""
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in rng.integers(0, 5000, 120)]
    texts = {}
    for i in range(300):
        words = list(base if i < 200 else texts[int(rng.integers(0, 200))].split())
        for at in rng.choice(len(words), rng.integers(1, 9), replace=False):
            words[at] = f"new{rng.integers(0, 10**6)}"
        texts[i] = " ".join(words[:len(words) - int(rng.integers(0, 12)) * (i % 3 == 0)])
    want = linked_groups(texts)
    rows = bag_minhash.near_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.group_id for r in rows} == want
    assert 20 < len(set(want.values())) < 280


def test_near_copies_of_odd_rows(odd_documents, no_documents):
    rows = bag_minhash.near_copies(odd_documents).collect()
    assert Counter((r.doc_id, r.group_id) for r in rows) == Counter(
        [(1, 1), (2, 1), (3, 3), (4, 4), (5, 5), (6, 6), (7, 7), (7, 7), (8, 8), (None, None), (9, 9)])
    assert bag_minhash.near_copies(no_documents).count() == 0


def test_near_copies_without_an_id_or_under_a_shared_one_go(spark):
    """Made-up texts in pairs that differ in their last word."""
    a, b, c, d = ([" ".join(f"{x}{i}" for i in range(40)) + end for end in ("", " more")] for x in "abcd")
    rows = [(1, a[0]), (1, b[0]), (2, a[1]), (3, b[1]), (None, c[0]), (None, c[1]), (None, c[1]), (None, d[0]), (4, d[1]), (None, ""), (None, None), (5, "x y"), (5, "x y")]
    left = Counter(map(tuple, bag_minhash.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    one_of_c = [x for x in left if x[1] in c]
    assert len(one_of_c) == 1
    assert left == Counter([(1, a[0]), (1, b[0]), *one_of_c, (4, d[1]), (None, ""), (None, None), (5, "x y")])


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, None), (101, 100)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)}
    assert components(spark.createDataFrame([], "x long, y long")).count() == 0
