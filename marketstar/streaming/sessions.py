"""Group users' events into sessions while they arrive, however late.

The stream only adds events to a store, and merges drop repeats, so no event is
too late and no state grows. Sessions are formed when they are read. Each
user's events are first joined up day by day, then the few resulting stretches of
each user, so a user with very many events doesn't end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketstar.streaming.versions import BATCH, read_store, run_until_caught_up, store_writer

EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
])
GAP_MINUTES = 30


def stream_user_events(event_stream: DataFrame, target: str, checkpoint: str):
    """Add the events of known users and times to the store at ``target``."""
    events = event_stream.where("user_id IS NOT NULL AND ts IS NOT NULL").select("event_id", "ts", "user_id")
    merge = lambda rows: rows.groupBy("event_id", "ts", "user_id").agg(F.min(BATCH).alias(BATCH))
    return run_until_caught_up(events.writeStream.foreachBatch(store_writer(target, merge)), checkpoint)


def user_sessions(events: DataFrame, gap_minutes: float = GAP_MINUTES) -> DataFrame:
    """Sessions of each user: events of which each comes at most ``gap_minutes`` after the one before.

    ``events`` counts distinct event ids, so repeated rows change nothing.
    """
    micros = int(gap_minutes * 60_000_000)

    def parted(rows: DataFrame, keys: list[str], start: str, end: str, name: str) -> DataFrame:
        """Name each stretch of rows without a longer pause by its first ``start``."""
        by_time = Window.partitionBy(*keys).orderBy(start)
        pause = F.timestamp_diff("MICROSECOND", F.lag(end).over(by_time), F.col(start))
        first = F.when(F.coalesce(pause > micros, F.lit(True)), F.col(start))
        return rows.withColumn(name, first).withColumn(name, F.last(name, ignorenulls=True).over(by_time))

    known = events.where("user_id IS NOT NULL AND ts IS NOT NULL").select("user_id", "ts", "event_id", F.to_date("ts").alias("day"))
    stretches = parted(known.distinct(), ["user_id", "day"], "ts", "ts", "stretch")
    counted = stretches.groupBy("user_id", "stretch").agg(F.max("ts").alias("until"))
    sessions = parted(counted, ["user_id"], "stretch", "until", "session_start")
    return stretches.join(sessions.select("user_id", "stretch", "session_start"), ["user_id", "stretch"]).groupBy(
        "user_id", "session_start").agg(F.max("ts").alias("session_end"), F.count_distinct("event_id").alias("events"))


def read_user_sessions(spark: SparkSession, target: str, gap_minutes: float = GAP_MINUTES) -> DataFrame:
    """Current sessions of all stored events."""
    return user_sessions(read_store(spark, target, EVENT_SCHEMA), gap_minutes)


USER_SESSIONS_SQL = """
WITH known AS (SELECT DISTINCT user_id, ts, event_id FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (
  SELECT *, coalesce(date_diff('microsecond', lag(ts) OVER w, ts) > 1800000000, true) AS fresh
  FROM known WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)
),
numbered AS (SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS session FROM marked)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS events
FROM numbered GROUP BY user_id, session"""
