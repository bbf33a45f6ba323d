"""Client change history checked against a brute-force replay of the arrivals."""

import os

from pyspark.sql import functions as F

from filingscope.operators.flatten import resolved_client_id
from filingscope.operators.history import TRACKED_CLIENT_COLUMNS, client_change_history
from filingscope.sources.landed import read_arrivals


def test_change_history_matches_replay(spark, data_root):
    for name in ("sf0.001", "odd"):
        arrivals = read_arrivals(spark, os.path.join(data_root, name))
        c = F.col("client")
        rows = arrivals.filter(c.isNotNull()).select(
            resolved_client_id(c["id"], c["name"]).alias("client_id"), "run_no", "page_no", "position",
            *[c[k].alias(k) for k in TRACKED_CLIENT_COLUMNS]).filter(F.col("client_id").isNotNull()).distinct().collect()
        last = {}
        expected = set()
        for r in sorted(rows, key=lambda r: (r.client_id, r.run_no, r.page_no, r.position)):
            values = tuple(r[k] for k in TRACKED_CLIENT_COLUMNS)
            prev = last.get(r.client_id)
            if prev is None:
                expected.add((r.client_id, r.run_no, r.page_no, r.position, ()))
            else:
                changed = tuple(k for k, a, b in zip(TRACKED_CLIENT_COLUMNS, prev, values) if a != b)
                if changed:
                    expected.add((r.client_id, r.run_no, r.page_no, r.position, changed))
            last[r.client_id] = values
        got = {(r.client_id, r.run_no, r.page_no, r.position, tuple(r.changed))
               for r in client_change_history(arrivals).collect()}
        assert got == expected and expected
