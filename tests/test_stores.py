"""Stores behind the streams: merges, stops at any point, compact exports and user sessions."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marketstar.operators.history import order_status_history
from marketstar.sources.raw import read_raw_table
from marketstar.streaming import exports, sessions, versions
from marketstar.streaming.versions import read_manifest, read_store, store_writer, stream_raw_table
from test_streaming import rows, stream_in_two_runs

SCHEMA = "key long, value long"


def test_reading_a_store_stays_flat_over_100_batches(spark, scratch):
    store, schema = str(scratch), spark.createDataFrame([], SCHEMA).schema
    latest = lambda rows: rows.groupBy("key").agg(F.max_by("value", "batch_id").alias("value"), F.max("batch_id").alias("batch_id"))
    write, opened = store_writer(store, latest, fanout=4), []
    for batch in range(100):
        write(spark.createDataFrame([(batch % 7, batch), (1000 + batch, batch)], SCHEMA).coalesce(1), batch)
        opened.append(len(read_manifest(spark, store).segments))
    assert max(opened) <= 3 * 4 and max(opened[-20:]) <= max(opened[60:80])
    found = latest(read_store(spark, store, schema)).collect()
    assert {r["key"]: r["value"] for r in found} == {b % 7: b for b in range(100)} | {1000 + b: b for b in range(100)}


def test_a_stop_at_any_write_loses_and_repeats_nothing(spark, scratch, monkeypatch):
    from pyspark.sql import DataFrameWriter

    store, schema = str(scratch), spark.createDataFrame([], SCHEMA).schema
    parquet, left = DataFrameWriter.parquet, [0]

    def stopping(self, path, *args, **kwargs):
        if left[0] == 0:
            raise KeyboardInterrupt
        left[0] -= 1
        parquet(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
    for batch in range(9):
        rows_ = spark.createDataFrame([(batch, batch)], SCHEMA).coalesce(1)
        for allowed in range(6):  # each attempt gets one write further, then the whole batch is replayed
            left[0] = allowed
            try:
                store_writer(store, lambda r: r, fanout=2)(rows_, batch)
                done = batch + 1
            except KeyboardInterrupt:
                done = None
            found = sorted(r["key"] for r in read_store(spark, store, schema).collect())
            assert found in ([list(range(done))] if done else [list(range(batch)), list(range(batch + 1))])
        assert found == list(range(batch + 1))


def test_compact_exports_hold_each_distinct_row_once(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "FANOUT", 2)
    base = str(data_dir / "odd")
    target = stream_in_two_runs(spark, tmp_path, base, "raw_orders", exports.compact_order_exports)
    raw = read_raw_table(spark, base, "raw_orders")
    stored = exports.read_order_exports(spark, target)
    assert stored.schema.names == raw.schema.names and rows(stored) == rows(raw.distinct())
    assert rows(order_status_history(stored)) == rows(order_status_history(raw))


def _brute_force(events, gap):
    found, users = [], {}
    for event, ts, user in set(events):
        if user is not None and ts is not None:
            users.setdefault(user, []).append((ts, event))
    for user, seen in users.items():
        seen.sort()
        session = [seen[0]]
        for one in seen[1:] + [None]:
            if one is None or one[0] - session[-1][0] > gap:
                found.append((user, session[0][0], session[-1][0], len({e for _, e in session})))
                session = []
            session.append(one)
    return sorted(found)


def test_late_events_lengthen_and_join_sessions(spark, scratch):
    rng, start = random.Random(6), dt.datetime(2024, 1, 1, 20)
    minutes = lambda n: start + dt.timedelta(minutes=n)
    events = [(i, minutes(rng.randint(0, 2000) * rng.choice([0.5, 1])), rng.choice([1, 1, 1, 2, 3, None])) for i in range(400)]
    events += [(1000, minutes(5000), 9), (1001, minutes(5060), 9), (1002, None, 9), (1000, minutes(5001), 9), *events[:50]]
    rng.shuffle(events)
    events += [(1003, minutes(5030), 9)]  # comes last and joins two sessions, half an hour from each
    schema = sessions.EVENT_SCHEMA
    for i in range(0, len(events), 80):
        spark.createDataFrame(events[i : i + 80], schema).coalesce(1).write.mode("append").parquet(str(scratch / "events.parquet"))
        sessions.stream_user_events(stream_raw_table(spark, str(scratch), "events", schema=schema), str(scratch / "t"), str(scratch / "p"))
        found = sorted(tuple(r) for r in sessions.read_user_sessions(spark, str(scratch / "t")).collect())
        assert found == _brute_force(events[: i + 80], dt.timedelta(minutes=30))
    assert (9, minutes(5000), minutes(5060), 3) in found


@pytest.mark.parametrize("gap", [0, 1])
def test_sessions_at_the_edge_of_the_gap(spark, gap):
    events = [(1, dt.datetime(2024, 1, 1), 1), (2, dt.datetime(2024, 1, 1, 0, 1), 1), (3, dt.datetime(2024, 1, 1, 0, 2, 0, 1), 1)]
    found = sessions.user_sessions(spark.createDataFrame(events, sessions.EVENT_SCHEMA), gap).collect()
    assert sorted(r["events"] for r in found) == ([1, 1, 1] if gap == 0 else [1, 2])
