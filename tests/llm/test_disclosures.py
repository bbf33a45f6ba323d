"""Personal data and words that give it away. All addresses, numbers and names are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from filingscope.llm import disclosures

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    """Every pattern searched as it stands."""
    def fits(kind, written):
        digits = re.sub("[^0-9]", "", written)
        if kind == "ip":
            return all(int(p) <= 255 for p in written.split("."))
        if kind == "phone":
            return 8 <= len(digits) <= 15
        if kind == "card":
            total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
            return 16 <= len(digits) <= 19 and total % 10 == 0
        return True
    return [(kind, *m.span()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if fits(kind, m.group())]


def test_spans_equal_plain_search():
    rng = random.Random(3)
    pieces = ["a", "b.c", "@", "@x.y", ".", "-", " ", "+", "1", "25", "255", "256", "0", "4111 1111 1111 1111", "4111-1111-1111-1112", "(", ")", "é", "٣", "+1 (555) 010-9999", "1.2.3.4", "a@b.c-d.e"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 12)))
        assert disclosures.personal_spans(text) == plain_spans(text), text
    assert disclosures.personal_spans("a" * 300_000 + "@b " + "1" * 300_000) == []


def corpus(spark):
    """A code name is used beside one address only, in changing words; other words are used everywhere."""
    rng = random.Random(4)
    words = ["river", "stone", "cloud", "market", "green", "paper", "seven", "window", "letter", "1999"]
    some = lambda n: " ".join(rng.choices(words, k=n))
    texts = [f"{some(30)} Bluefin {some(3)} ann@example.org {some(3)} 7731 {some(30)}" for _ in range(8)]
    texts += [some(300) for _ in range(200)]
    texts += ["Quartz was written once to bob@example.org and copied"] * 50
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_words_that_give_an_address_away_are_generalised(spark):
    docs = corpus(spark)
    rows = {r.doc_id: r for r in disclosures.disclosures(docs).collect()}
    text = dict(docs.collect())
    for i in range(8):
        assert [(text[i][t.start:t.end], t.replacement) for t in rows[i].terms] == [("Bluefin", "[name]"), ("7731", "[number]")]
    assert all(not rows[i].terms for i in range(8, 258))
    hidden = {r.doc_id: r.text for r in disclosures.sanitised(docs).collect()}
    assert hidden[0] == text[0].replace("Bluefin", "[name]").replace("ann@example.org", "[email]").replace("7731", "[number]")
    assert hidden[8] == text[8] and "[email]" in hidden[250] and len(hidden) == 258


def test_lists_of_spans(spark, small):
    texts = dict(spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect())
    rows = disclosures.document_disclosures(spark, small).collect()
    assert len(rows) == len(texts) and sum(r.n_email + r.n_ip + r.n_card + r.n_phone for r in rows) > 0
    for r in rows:
        spans = plain_spans(texts[r.doc_id])
        written = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in spans) for k in PATTERNS]
        assert r.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert r.spans.startswith(written) and all(s.startswith("term:") for s in r.spans[len(written):].strip(",").split(",") if s)


def test_kinds_that_disclose_as_much_are_removed(spark):
    """No other number occurs anywhere, so the kind alone would still point to the address."""
    words = spark.createDataFrame([("7731", 8), ("Bluefin", 8), ("Ann", 100_000), ("the", 900_000)], "word string, n long")
    near = spark.createDataFrame([(1, w, i) for i in range(8) for w in ("7731", "Bluefin", "the")], "entity long, word string, phrasing long")
    assert {r.term for r in disclosures.disclosing(near, words, 0.9, 3).collect()} == {"7731", "[number]", "Bluefin"}


def test_odd_documents(spark, odd_documents, no_documents):
    assert disclosures.disclosures(no_documents).collect() == []
    assert disclosures.sanitised(no_documents).collect() == []
    more = odd_documents.unionByName(odd_documents.limit(1).withColumns({"doc_id": F.lit(None).cast("long"), "text": F.lit("x@y.z " * 5_000)}))
    rows = disclosures.disclosures(more).collect()
    assert len(rows) == more.count() and sorted(len(r.found) for r in rows)[-2:] == [0, 5_000]
    same = disclosures.sanitised(more)
    assert same.columns == more.columns and same.count() == more.count()
    assert same.exceptAll(more).collect()[0].text == "[email] " * 5_000
