"""Streaming ingest equals a batch load, whatever the split into files and across restarts."""

import datetime as dt
import os
import tempfile

from builders import activity, arrival, frame
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from filingscope import schemas
from filingscope.operators.flatten import TABLE_NAMES, build_store, extract_registrants, public_columns
from filingscope.operators.topics import load_dictionary, tag_topics, topic_counts
from filingscope.sources.landed import read_arrivals, read_topic_dictionary
from filingscope.plans import streams
from filingscope.streaming.alerts import known_pairs, raise_alerts, stream_alerts
from filingscope.streaming.ingest import current_store, stream_store
from filingscope.streaming.versioned import committed_batches


def snapshot(store):
    return {name: sorted(tuple(str(v) for v in r) for r in df.select(*public_columns(name)).collect())
            for name, df in zip(TABLE_NAMES, store)}


def land_in_parts(arrivals, folder, runs):
    for chunk in runs:
        arrivals.filter(F.col("run_no").isin(chunk)).coalesce(1).write.mode("append").parquet(folder)


def test_stream_in_parts_with_restart_equals_batch(spark, small):
    arrivals = read_arrivals(spark, small)
    runs = sorted(r.run_no for r in arrivals.select("run_no").distinct().collect())
    # Later runs land first for some parts, and a part is landed twice (a replayed page set).
    parts = [runs[i::4] for i in range(4)]
    work = tempfile.mkdtemp(prefix="filingscope-test-")
    source = os.path.join(work, "landing")
    root = os.path.join(work, "stream")
    dictionary = load_dictionary(read_topic_dictionary(spark, small))
    land_in_parts(arrivals, source, parts[:2])
    stream_store(spark, source, root, dictionary, compact_every=2)
    land_in_parts(arrivals, source, parts[2:] + [parts[0]])
    stream_store(spark, source, root, dictionary, compact_every=2)
    streamed, tags = current_store(spark, root)
    assert snapshot(streamed) == snapshot(build_store(arrivals)._replace(registrants=extract_registrants(arrivals)))
    expected = {r.topic_key: r.activities for r in topic_counts(tag_topics(build_store(arrivals).activities, dictionary)).collect()}
    got = {r.topic_key: r.activities for r in topic_counts(tags).collect()}
    assert got == expected and expected
    assert os.path.isdir(os.path.join(root, "snapshots"))


def test_a_later_call_reads_only_what_landed_since(spark, tmp_path):
    """Made-up filings; the second call must not need the files of the first."""
    source, root = str(tmp_path / "filing_arrivals.parquet"), str(tmp_path / "stream")
    first = [arrival(1, 1, 0, "f-1", activities=[activity()]), arrival(1, 1, 1, "f-2", activities=[activity()])]
    frame(spark, first).coalesce(1).write.parquet(source)
    assert streams.stream_ingest_filings(spark, str(tmp_path), root).count() == 2
    frame(spark, [arrival(2, 1, 0, "f-2", income="7.00", activities=[]), arrival(2, 1, 1, "f-3")]).coalesce(1).write.mode("append").parquet(source)
    got = {r.filing_uuid: r.income for r in streams.stream_ingest_filings(spark, str(tmp_path), root).collect()}
    assert got == {"f-1": 1000.0, "f-2": 7.0, "f-3": 1000.0}
    assert committed_batches(spark, root) == [0, 1]
    assert current_store(spark, root)[0].activities.count() == 1


def test_alerts_are_raised_once(spark, tmp_path):
    """Made-up filings: run 1 is history, the others land day by day."""
    lumber, visas = [activity(text="lumber")], [activity(text="visas"), activity(text="Visas and lumber")]
    firm = lambda name: (None, name, None)
    days = [
        [arrival(1, 1, 0, "f-1", client=firm("Acme Inc."), activities=lumber)],
        [arrival(2, 1, 0, "f-2", client=firm("ACME"), activities=visas), arrival(2, 1, 1, "f-3", client=firm("Beta"), activities=None),
         arrival(2, 1, 1, " ", client=firm("Lost"), activities=lumber), arrival(2, 2, 0, "f-5", client=firm("Beta"), activities=lumber),
         arrival(2, 2, 0, "f-4", client=firm("Beta"), activities=lumber), arrival(2, 2, 1, "f-6", client=None, activities=lumber)],
        [arrival(3, 1, 0, "f-2", client=firm("Acme"), activities=[]), arrival(3, 1, 1, "f-7", client=firm("Beta"), activities=visas)],
    ]
    log = [(1, 1, "backfill", 2023, None, 1, None, 1, dt.datetime(2024, 1, 1)), (2, 1, "incremental", None, None, 1, None, 1, dt.datetime(2024, 1, 2))]
    spark.createDataFrame(log, schemas.PAGE_LOG).write.parquet(str(tmp_path / "page_log.parquet"))
    words = [("lumber", "", ["lumber"], None, None), ("visas", "", ["visas"], None, None)]
    dictionary = load_dictionary(spark.createDataFrame(words, schemas.TOPIC_DICTIONARY))
    expected = [("visas", "acme", 2, 1, 0, "f-2"), ("lumber", "beta", 2, 2, 0, "f-4"), ("visas", "beta", 3, 1, 1, "f-7")]
    folder, root = str(tmp_path), str(tmp_path / "alerts")
    for day, so_far in zip(days, (0, 2, 3)):
        frame(spark, day).coalesce(1).write.mode("append").parquet(f"{folder}/filing_arrivals.parquet")
        got = stream_alerts(spark, folder, root, dictionary, compact_every=2)
        assert {tuple(r[c] for c in ("topic_key", "name_key", "run_no", "page_no", "position", "filing_uuid")) for r in got.collect()} == set(expected[:so_far])
        assert got.count() == so_far
    for batch_id in (1, 2):  # replayed after a stop, the first of them when its snapshot was written already
        raise_alerts(frame(spark, days[batch_id]), batch_id, folder, root, dictionary, 2)
        assert known_pairs(spark, root).count() == 4


def test_many_small_files_make_one_batch(spark, tmp_path):
    """The work of a stream follows what landed, not the number of files it landed in. Made-up filings."""
    rows = [arrival(1, 1, i, f"f-{i}", activities=[activity(text="lumber")]) for i in range(6)]
    frame(spark, rows).repartition(6).write.parquet(str(tmp_path / "filing_arrivals.parquet"))
    log = [(1, p, "backfill", 2023, None, 1, None, 1, dt.datetime(2024, 1, 1)) for p in range(6)]
    spark.createDataFrame(log, schemas.PAGE_LOG).repartition(6).write.parquet(str(tmp_path / "page_log.parquet"))
    words = [("lumber", "", ["lumber"], None, None)]
    spark.createDataFrame(words, schemas.TOPIC_DICTIONARY).write.parquet(str(tmp_path / "topic_dictionary.parquet"))
    for job in (streams.stream_topic_counts, streams.stream_page_monitor, streams.stream_topic_alerts):
        root = str(tmp_path / job.__name__)
        job(spark, str(tmp_path), root).collect()
        assert committed_batches(spark, root)[:1] == [0] and len(committed_batches(spark, root)) <= 2


def test_a_batch_is_not_held_in_memory(spark, tmp_path, monkeypatch):
    """A gigabyte of landed files is far more once its rows are unpacked. Made-up filings."""
    held, persist = [], DataFrame.persist
    monkeypatch.setattr(DataFrame, "persist", lambda df, *args: held.append(1) or persist(df, *args))
    frame(spark, [arrival(1, 1, i, f"f-{i}", activities=[activity()]) for i in range(3)]).write.parquet(str(tmp_path / "filing_arrivals.parquet"))
    assert streams.stream_ingest_filings(spark, str(tmp_path), str(tmp_path / "stream")).count() == 3
    assert not held
