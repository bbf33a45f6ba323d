import datetime as dt
import random

import numpy as np

from filingscope.llm import revisits, rotation_codes, url_verdicts


def test_near_vectors_match_all_cosines(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(60):
        centre = rng.standard_normal(32)
        rows += [((centre + rng.standard_normal(32) * s).tolist(), i % 3) for s in (0, 0.2, 0.35, 0.5)]
    rows += [(None, 1), ([0.0] * 32, 1), ([float("nan")] * 32, 1), ([None] * 32, 1), (rows[0][0], None), (rows[0][0], 0), ([2 * x for x in rows[0][0]], 0), ([1.0, 2.0], 0)]
    data = [(i, v, label) for i, (v, label) in enumerate(rows)]
    monkeypatch.setattr(rotation_codes, "BLOCK", 30)
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in rotation_codes.near_vectors(vectors).collect()}

    usable = {i: (np.array(v, float), label) for i, v, label in data if v and label is not None and None not in v and np.isfinite(v).all() and np.any(v)}
    close = lambda a, b: len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93
    links = {i: [j for j, (b, m) in usable.items() if j != i and m == label and close(a, b)] for i, (a, label) in usable.items()}
    for i, _, _ in data:
        seen, todo = {i}, [i]
        while todo:
            new = set(links.get(todo.pop(), [])) - seen
            seen |= new
            todo += new
        assert got[i] == (len(links.get(i, [])), min(seen), min(seen) == i)
    assert rotation_codes.near_vectors(vectors.limit(0)).count() == 0


def test_verdicts_of_rules_and_aliases(spark):
    # Made-up addresses.
    rules = spark.createDataFrame([("com", "/", "allow"), ("bad.com", "/x/", "block"), ("org", "/bad/", "block")], "host string, path string, action string")
    urls = ["http://WWW.Bad.com/x/1?q", "https://bad.com/y", "http://notbad.com/x/", "http://a.net/1", "http://b.net/2", "http://c.net", "http://a.org/bad/", None, "no address", "http://b.net/2"]
    pages = spark.createDataFrame([(i, u, None, "extra") for i, u in enumerate(urls)], "page_id long, url string, html string, node string")
    links = spark.createDataFrame([(urls[3], urls[6]), (urls[4], urls[0]), (urls[4], urls[1]), (None, urls[5])], "url string, target string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_verdicts.url_verdicts(pages, links, rules).collect()}
    assert got == {
        0: ("www.bad.com", "/x/1", "bad.com/x/", "block"), 1: ("bad.com", "/y", "com/", "allow"), 2: ("notbad.com", "/x/", "com/", "allow"),
        3: ("a.net", "/1", None, "block"), 4: ("b.net", "/2", None, "allow"), 5: ("c.net", "", None, "allow"), 6: ("a.org", "/bad/", "org/bad/", "block"),
        7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("b.net", "/2", None, "allow")}


def test_links_in_pages(spark):
    html = '<head><LINK href="http://x.org/a" rel="canonical"><meta http-equiv=refresh content="0; url=http://x.org/b"></head>'
    pages = spark.createDataFrame([(1, "http://x.org/c", html), (2, "http://x.org/d", None), (3, None, html)], "page_id long, url string, html string")
    assert {tuple(r) for r in url_verdicts.page_links(pages).collect()} == {("http://x.org/c", "http://x.org/a"), ("http://x.org/c", "http://x.org/b")}


def test_relative_links_in_pages(spark):
    # Made-up addresses.
    canonical, refresh = '<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'
    pages = [("https://x.org/a/b?q", canonical.format("/en/7") + refresh.format("//y.org/z")), ("http://x.org/a/b", canonical.format("../c?to=http://z.org/")),
             ("http://x.org/a/d", '<base href="/base/">' + canonical.format("e")), ("no address", canonical.format("/f?to=http://z.org/")), ("http://x.org/g", canonical.format("//[bad"))]
    links = url_verdicts.page_links(spark.createDataFrame(pages, "url string, html string"))
    assert {tuple(r) for r in links.collect()} == {
        ("https://x.org/a/b?q", "https://x.org/en/7"), ("https://x.org/a/b?q", "https://y.org/z"), ("http://x.org/a/b", "http://x.org/c?to=http://z.org/"),
        ("http://x.org/a/d", "http://x.org/base/e")}


def test_links_as_pages_write_them(spark):
    # Made-up pages: character references, apostrophes in addresses, and links in comments.
    pages = [("http://x.org/1", '<link rel="canonical" href="/p?a=1&amp;b=2">'), ("http://x.org/2", """<link rel=canonical href="/o'neil">"""),
             ("http://x.org/3", '<!-- <link rel="canonical" href="/old"> --><link data-href="/no" href = \'/new\' rel = "canonical">'),
             ("http://x.org/4", """<meta http-equiv="refresh" content="0; URL='/it&#39;s'">"""), ("http://x.org/5", '<!-- <link rel="canonical" href="/never">'),
             ("http://x.org/6", """<meta http-equiv="refresh" content="5;url=/o'neil?q=a">"""), ("http://x.org/7", '<meta http-equiv="refresh" content="30">')]
    links = url_verdicts.page_links(spark.createDataFrame(pages, "url string, html string"))
    assert {tuple(r) for r in links.collect()} == {
        ("http://x.org/1", "http://x.org/p?a=1&b=2"), ("http://x.org/2", "http://x.org/o'neil"), ("http://x.org/3", "http://x.org/new"),
        ("http://x.org/4", "http://x.org/it's"), ("http://x.org/6", "http://x.org/o'neil?q=a")}


def test_revisits_find_the_latest_earlier_response(spark):
    at = lambda h, m=0: dt.datetime(2024, 5, 1, h, m)
    full, none = "response", "revisit"
    records = [
        (1, "http://www.x.org/a/", at(1), full, 200, {"etag": "v1", "content-type": "text/html"}, "first"),
        (2, "https://x.org/a#top", at(5, 10), full, 200, {"etag": "v2", "content-type": "text/html", "date": "old"}, "second"),
        (3, "http://X.org:80/a", at(3), none, 304, {"etag": "v1"}, None),
        (4, "http://x.org/a", at(5, 20), none, 304, {"etag": "v2", "date": "new", "content-type": "wrong"}, None),
        (5, "http://x.org/a", at(9), none, 304, {"etag": "v1"}, None),
        (6, "http://x.org/a", at(1), none, 304, {"etag": "v1"}, None),
        (7, "http://x.org/a", at(9), none, 304, None, None),
        (8, None, at(9), none, 304, {"etag": "v1"}, None),
        (9, "http://x.org/a", None, none, 304, {"etag": "v1"}, None),
    ]
    frame = spark.createDataFrame(records, "record_id long, url string, captured_at timestamp, kind string, status int, headers map<string,string>, payload string")
    got = {r.record_id: r for r in revisits.resolved_revisits(frame).collect()}
    assert {i: (r.original_id, r.state, r.payload) for i, r in got.items()} == {
        3: (1, "resolved", "first"), 4: (2, "resolved", "second"), 5: (2, "changed", None), 6: (None, "missing", None),
        7: (2, "unverified", None), 8: (None, "missing", None), 9: (None, "missing", None)}
    assert got[4].headers == {"etag": "v2", "date": "new", "content-type": "text/html"}
    assert revisits.resolved_revisits(frame.limit(0)).count() == 0


RECORDS = "record_id long, url string, captured_at timestamp, kind string, status int, headers map<string,string>, payload string"


def test_revisits_pass_over_errors_and_compare_weakly(spark):
    at = lambda h: dt.datetime(2024, 5, 1, h)
    records = [
        (1, "http://x.org/a", at(1), "response", 200, {"etag": 'W/"v1"'}, "good"), (1, "http://x.org/a", at(1), "response", 200, {"etag": 'W/"v1"'}, "good"),
        (2, "http://x.org/a", at(2), "response", 503, {"etag": '"down"'}, "try later"), (3, "http://x.org/a", at(2), "response", 206, {"etag": '"v1"'}, "go"),
        (4, "http://x.org/a", at(3), "revisit", 304, {"etag": '"v1"'}, None), (4, "http://x.org/a", at(3), "revisit", 304, {"etag": '"v1"'}, None),
        (None, "http://x.org/a", at(4), "revisit", 304, {"etag": '"v1"'}, None)]
    got = revisits.resolved_revisits(spark.createDataFrame(records, RECORDS)).collect()
    assert sorted((str(r.record_id), r.state, r.original_id, r.payload) for r in got) == [("4", "resolved", 1, "good")] * 2 + [("None", "resolved", 1, "good")]


def test_revisits_equal_a_search_of_all_responses(spark):
    rng, start = random.Random(9), dt.datetime(2024, 5, 1)
    records = []
    for i in range(600):
        full = rng.random() < 0.4
        headers = {k: rng.choice(["1", "2"]) for k in ("etag", "last-modified") if rng.random() < 0.8}
        records.append((i, f"http://x.org/{rng.randint(0, 5)}", start + dt.timedelta(minutes=rng.randint(0, 600)), "response" if full else "revisit",
                        rng.choice([200, 200, 404]) if full else 304, headers, f"page {i}" if full else None))
    want = {}
    for i, url, at, kind, _, headers, _ in records:
        if kind == "revisit":
            last = max((r for r in records if r[1] == url and r[2] < at and r[4] == 200), key=lambda r: (r[2], r[0]), default=None)
            shared = [k for k in ("etag", "last-modified") if last and k in headers and k in last[5]]
            state = "missing" if not last else "unverified" if not shared else "resolved" if headers[shared[0]] == last[5][shared[0]] else "changed"
            want[i] = (last and last[0], state, last[6] if state == "resolved" else None)
    got = {r.record_id: (r.original_id, r.state, r.payload) for r in revisits.resolved_revisits(spark.createDataFrame(records, RECORDS)).collect()}
    assert got == want
