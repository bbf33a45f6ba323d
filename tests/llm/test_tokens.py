import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from filingscope.llm import packing, source_mix, token_prefixes


@pytest.mark.parametrize("name", ["documents", "odd_documents", "no_documents"])
def test_prefix_counts_match_the_tokenizer(request, name, tokenizer_dir):
    docs, path = request.getfixturevalue(name), os.path.join(tokenizer_dir, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    n = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    texts = docs.select("doc_id", "text").collect()
    table = token_prefixes.token_prefixes(docs, path).select("*", token_prefixes.n_tokens().alias("n"), token_prefixes.fitting_chars(9).alias("fit")).collect()
    assert Counter((r.doc_id, r.n, r.n_bytes) for r in table) == Counter((r.doc_id, n(r.text or ""), len((r.text or "").encode())) for r in texts)
    by_id = {r.doc_id: r.text or "" for r in texts}
    for r in table[:40]:
        text = by_id[r.doc_id]
        for end, count in list(zip(r.word_ends, r.token_counts))[:25]:
            assert n(text[:end]) == count
        assert n(text[:r.fit]) <= 9


@pytest.mark.parametrize("name", ["documents", "odd_documents", "no_documents"])
def test_pieces_hold_the_tokenizer_s_ids_and_fill_sequences(request, name, tokenizer_dir):
    docs, path = request.getfixturevalue(name), os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.place_pieces(packing.token_pieces(docs, path)).collect()
    want = Counter((r.doc_id, zlib.crc32(np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2], "<u4").tobytes())) for r in docs.select("doc_id", "text").collect())
    once = [r for r in rows if r.doc_id not in (7, None)] if name == "odd_documents" else rows
    texts = defaultdict(list)
    for r in sorted(once, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == sum(len(x) // 4 for x in texts[r.doc_id]) and r.length == len(r.ids) // 4 <= 1024
        assert r.piece == 0 or r.length == 1024
        texts[r.doc_id].append(bytes(r.ids))
    assert {(i, zlib.crc32(b"".join(x))) for i, x in texts.items()} == {k for k in want if name != "odd_documents" or k[0] not in (7, None)}
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 1024
    least = -(-sum(r.length for r in rows) // 1024)
    assert len(sequences) <= least * 1.03 + 1


def test_plan_matches_best_fit_decreasing():
    rng = np.random.default_rng(3)
    sizes = sorted(rng.integers(1, 101, 3000).tolist(), reverse=True)
    gaps = []
    for s in sizes:
        fits = [g for g in gaps if g >= s]
        gaps.append((gaps.pop(gaps.index(min(fits))) if fits else 100) - s)
    plan = packing.best_fit_plan(Counter(sizes), 100)
    assert sum(n for _, _, n, _, _ in plan) == len(sizes)
    assert max(first + n for _, _, n, first, _ in plan) == len(gaps)


def test_targets_share_out_the_excess():
    assert source_mix.source_targets([100, 100, 100], [5, 2, 1], 3) == [187.5, 75.0, 37.5]
    assert source_mix.source_targets([10, 100, 190], [5, 2, 1], 3) == [30.0, 180.0, 90.0]
    assert source_mix.source_targets([0, 0], [5, 2], 3) == [0.0, 0.0]


@pytest.mark.parametrize("name", ["documents", "odd_documents", "no_documents"])
def test_mix_takes_each_target_exactly(request, name):
    docs = request.getfixturevalue(name)
    rows = source_mix.mixed_words(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 3 * r["size"] for r in rows)
    taken, target, size = Counter(), {}, Counter()
    for r in rows:
        taken[r.source] += r.taken
        size[r.source] += r["size"]
        target[r.source] = r.target
    assert all(taken[s] == int(target[s]) for s in target)
    assert sum(target.values()) == pytest.approx(size.total())
    assert all(r.source_size == size[r.source] for r in rows)


def test_mixed_texts_hold_the_words_taken(documents):
    want = {r.doc_id: r.taken for r in source_mix.mixed_words(documents).where("taken > 0").collect()}
    mixed = source_mix.mixed_documents(documents)
    assert mixed.columns == documents.columns
    assert {r.doc_id: r.n for r in mixed.groupBy("doc_id").agg(F.sum(source_mix.n_words("text")).alias("n")).collect()} == want


def test_mix_holds_rows_without_an_id_and_other_texts_of_an_id(spark, odd_documents):
    # Made-up texts: no ids, one id for several texts and sources, and repeated rows.
    rows = [(None if i % 3 else i % 5, f"w{i} " * (i % 7 + 1), "ab"[i % 2]) for i in range(60)] + [(None, "again and again", "a")] * 30 + [(9, "same text", "c")] * 9
    for docs in (spark.createDataFrame(rows, "doc_id long, text string, source string"), spark.createDataFrame(rows[60:], "doc_id long, text string, source string"), odd_documents):
        want = {r.source: int(r.target) for r in source_mix.mixed_words(docs).collect() if int(r.target)}
        mixed = source_mix.mixed_documents(docs)
        assert mixed.columns == docs.columns
        assert {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(source_mix.n_words("text")).alias("n")).collect()} == want
        known = {(r.doc_id, r.source, r.text) for r in docs.collect()}
        cut = Counter(r.source for r in mixed.collect() if (r.doc_id, r.source, r.text) not in known)
        assert all(n == 1 for n in cut.values())
