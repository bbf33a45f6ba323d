"""The conversation trie against one built turn by turn. All turns are made up for the tests."""

import hashlib
import random

import pytest

from filingscope.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(turns, others=()):
    talks = {c: [] for c in others}
    for c, turn, role, text in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        talks.setdefault(c, []).append((role or "", text or ""))
    members = {}
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members.setdefault(tuple(talk[:d]), []).append(c)
    out = {}
    for path, convs in members.items():
        subtree = [p for p in members if p[:len(path)] == path]
        children = [p for p in subtree if len(p) == len(path) + 1]
        leaves = [p for p in subtree if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in subtree)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in subtree if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(path))
        out[min(convs), len(path)] = (min(members[path[:-1]]) if path else None, len(convs), len(children), len(leaves), saved,
                                      hashlib.sha256(ends.encode()).hexdigest())
    return out


def found(df):
    rows = [((r.conv_id, r.depth), tuple(r)[2:]) for r in df.collect()]
    assert len(rows) == len(dict(rows))
    return dict(rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_equals_plain_one(spark, seed):
    rng = random.Random(seed)
    turns = [(c, t if t else None, rng.choice(["user", None]), rng.choice(["", "é", "hello there", None]))
             for c in range(60) for t in range(rng.randint(1, 6))]
    turns += [(c, t, "user", "same") for c in range(100, 140) for t in range(3)]  # repeated conversations
    df = spark.createDataFrame(turns, SCHEMA).selectExpr("*", "1 AS depth", "2 AS node").repartition(7)
    others = spark.createDataFrame([(-5,), (7,), (500,), (None,)], "conv_id long")
    assert found(conversation_trie(df, others)) == plain_trie(turns, [-5, 7, 500])


def test_long_conversations_and_their_branches(spark):
    turns = [(1, t, "user", str(t)) for t in range(150)]
    for c in range(2, 12):
        turns += [(c, t, "user", str(t)) for t in range(12 * c)] + [(c, 1000, "user", "leaves here")]
    assert found(conversation_trie(spark.createDataFrame(turns, SCHEMA))) == plain_trie(turns)


def test_nothing_and_turns_without_conversation(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
    assert conversation_trie(spark.createDataFrame([(None, 1, "user", "x")], SCHEMA)).collect() == []
    twice = [(3, 1, "user", "x"), (3, 1, "user", "x")]
    assert found(conversation_trie(spark.createDataFrame(twice, SCHEMA))) == plain_trie(twice)
