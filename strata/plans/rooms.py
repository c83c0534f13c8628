"""Room booking jobs: double bookings and free rooms.

Bookings carry a half-open ``during`` range (``hi`` null means open-ended);
cancelled bookings are not live and hold no room.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.ranges import overlap_pairs, overlapping
from strata.sources.tables import read_table


def _live(spark: SparkSession, root: str) -> DataFrame:
    b = read_table(spark, root, "room_bookings", ["booking_id", "room_id", "during", "status"])
    return b.filter(F.col("status") != "cancelled").select(
        "booking_id", "room_id", F.col("during.lo").alias("lo"), F.col("during.hi").alias("hi"))


def room_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of live bookings of one room whose ranges overlap, with the overlap.

    Bookings meet on ``(room_id, day)`` bins, so a busy room spreads over many
    join keys instead of one; only pairs sharing a day are tested.
    """
    pairs = overlap_pairs(_live(spark, root), "room_id", "booking_id", "lo", "hi", bin_seconds=86400)
    return pairs.select(F.col("room_id").cast("int"), F.col("a_id").alias("booking_a"),
                        F.col("b_id").alias("booking_b"), "overlap_start", "overlap_end")


def free_rooms(spark: SparkSession, root: str, win_lo: str = "2026-02-14 18:00:00",
               win_hi: str = "2026-02-14 22:00:00", rooms: tuple[int, int] = (1, 200)) -> DataFrame:
    """Rooms in ``rooms`` (inclusive) with no live booking overlapping ``[win_lo, win_hi)`` UTC."""
    busy = overlapping(_live(spark, root), "lo", "hi", F.lit(win_lo).cast("timestamp"),
                       F.lit(win_hi).cast("timestamp")).select("room_id")
    every = spark.range(rooms[0], rooms[1] + 1).select(F.col("id").cast("int").alias("room_id"))
    return every.join(busy, "room_id", "left_anti")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

ROOM_CONFLICTS_SQL = """
WITH live AS (
  SELECT booking_id, room_id, during.lo AS lo, during.hi AS hi FROM room_bookings
  WHERE status <> 'cancelled' AND (during.hi IS NULL OR during.hi > during.lo))
SELECT a.room_id, a.booking_id AS booking_a, b.booking_id AS booking_b,
       greatest(a.lo, b.lo) AS overlap_start,
       CASE WHEN a.hi IS NULL THEN b.hi WHEN b.hi IS NULL THEN a.hi ELSE least(a.hi, b.hi) END AS overlap_end
FROM live a JOIN live b ON a.room_id = b.room_id AND a.booking_id < b.booking_id
WHERE (b.hi IS NULL OR a.lo < b.hi) AND (a.hi IS NULL OR b.lo < a.hi)
"""

FREE_ROOMS_SQL = """
SELECT r.room_id::INTEGER AS room_id FROM range(1, 201) r(room_id)
WHERE r.room_id NOT IN (
  SELECT room_id FROM room_bookings
  WHERE status <> 'cancelled' AND (during.hi IS NULL OR during.hi > during.lo)
    AND during.lo < TIMESTAMPTZ '2026-02-14 22:00:00+00'
    AND (during.hi IS NULL OR during.hi > TIMESTAMPTZ '2026-02-14 18:00:00+00'))
"""
