"""Rentals and booking requests whose days meet, without comparing them pairwise.

Interval j meets interval i (days [s, e), end excluded) exactly when either
  (a) j starts earlier and covers i's first day: s_j < s_i < e_j, or
  (b) j starts on one of i's days: s_i <= s_j < e_i.
The two cases are disjoint, so counts add up and smallest ids combine.

Equal intervals of one car are first put together, with their number and their
smallest id. What is left for a car is bounded by the calendar, however many
rentals it has. Both cases are then answered with a dyadic (segment-tree)
decomposition of the day axis. For (a), an interval is filed under the O(log D)
largest dyadic blocks that tile its days after the first; those that cover a
day are exactly those filed under the day's O(log D) ancestors, where D is the
longest interval. For (b), an interval is filed under the ancestors of its first
day, and i's days are tiled.

Rentals that meet no other, as most do where a car has one renter at a time, are
left out first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expr import ci_equals
from ..session import stored
from .quality import booking_checks

#: What makes two intervals equal.
INTERVAL = ["car_id", "start", "end"]


def _levels(L: int) -> Column:
    return F.sequence(F.lit(0), F.lit(L))


def _block(p: Column, level: Column) -> Column:
    """Index of the level-``level`` block holding day ``p``."""
    return F.floor(p / F.pow(F.lit(2.0), level)).cast("long")


def _ancestors(p: Column, L: int) -> Column:
    """(level, block) of every dyadic block up to level ``L`` containing day ``p``."""
    return F.transform(_levels(L), lambda l: F.struct(
        l.alias("lvl"), _block(p, l).alias("blk")))


def _tiling(lo: Column, hi: Column, L: int) -> Column:
    """The maximal dyadic blocks tiling days [lo, hi)."""
    def per_level(l):
        lo_l = F.ceil(lo / F.pow(F.lit(2.0), l)).cast("long")
        hi_l = _block(hi, l)
        left = F.when((lo_l < hi_l) & (F.pmod(lo_l, F.lit(2)) == 1),
                      F.struct(l.alias("lvl"), lo_l.alias("blk")))
        right = F.when((lo_l < hi_l) & (F.pmod(hi_l, F.lit(2)) == 1),
                       F.struct(l.alias("lvl"), (hi_l - 1).alias("blk")))
        return F.array(left, right)
    return F.filter(F.flatten(F.transform(_levels(L), per_level)), lambda x: x.isNotNull())


def _tagged(blocks: Column, case: str) -> Column:
    return F.transform(blocks, lambda b: F.struct(F.lit(case).alias("case"), b["lvl"].alias("lvl"), b["blk"].alias("blk")))


def _meeting(asked: DataFrame, filed: DataFrame, same_start: bool = True) -> DataFrame:
    """Per distinct ``asked`` interval that shares a day with ``filed`` ones:
    their number (``n``) and smallest id (``first``). Without ``same_start``,
    those that start on the same day do not count."""
    longest = asked.select("start", "end").union(filed.select("start", "end")) \
        .agg(F.max(F.datediff("end", "start"))).collect()[0][0]
    levels = (longest or 1).bit_length() - 1  # no larger block fits into any interval
    s, e = (F.unix_date(c).cast("long") for c in ("start", "end"))
    node = ["car_id", "case", "lvl", "blk"]
    nodes = (filed.groupBy(*INTERVAL).agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
             .select("car_id", "n", "first", F.explode(F.concat(
                 _tagged(_tiling(s + 1, e, levels), "covers"), _tagged(_ancestors(s, levels), "starts"))).alias("_b"))
             .select("car_id", "_b.*", "n", "first")
             .groupBy(*node).agg(F.sum("n").alias("n"), F.min("first").alias("first")))
    return (asked.select(*INTERVAL).distinct()
            .select(*INTERVAL, F.explode(F.concat(
                _tagged(_ancestors(s, levels), "covers"),
                _tagged(_tiling(s if same_start else s + 1, e, levels), "starts"))).alias("_b"))
            .select(*INTERVAL, "_b.*").join(nodes, node)
            .groupBy(*INTERVAL).agg(F.sum("n").alias("n"), F.min("first").alias("first")))


def _held_days(rentals: DataFrame) -> DataFrame:
    """Id and interval of the rentals that hold their car for at least a day:
    those with a car and both dates that are not Cancelled (null counts)."""
    return (rentals.filter(F.col("car_id").isNotNull() & (F.col("end_date") > F.col("start_date"))
                           & F.coalesce(~ci_equals("status", "Cancelled"), F.lit(True)))
            .select(F.col("rental_id").alias("id"), "car_id", F.col("start_date").alias("start"),
                    F.col("end_date").alias("end")))


def _meeting_others(held: DataFrame) -> DataFrame:
    """The rows of ``held`` that share a day with another of their car, with the
    number that start on the same day (``same``).

    A rental that starts alone on its day meets another if an earlier one ends
    after that day or the next one starts before its end. A car has one row for
    each day here, however many rentals it has.
    """
    by_day = Window.partitionBy("car_id").orderBy("start")
    earlier_end = F.max("end").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = (held.groupBy("car_id", "start").agg(F.count(F.lit(1)).alias("same"), F.max("end").alias("end"))
            .withColumns({"_earlier_end": earlier_end, "_next": F.lead("start").over(by_day)})
            .filter((F.col("same") > 1) | (F.col("_earlier_end") > F.col("start")) | (F.col("_next") < F.col("end"))))
    return held.join(days.select("car_id", "start", "same"), ["car_id", "start"])


def overlapping_rentals(rentals: DataFrame) -> DataFrame:
    """Rentals sharing at least one day with another non-cancelled rental of
    the same car: the number of such rentals and the smallest of their ids.

    Counted rentals have a car, both dates, end after start, and a status
    other than Cancelled (null included). Orphan car ids count.
    """
    day = ["car_id", "start"]
    met = stored(_meeting_others(_held_days(rentals)), "overlaps")
    # A rental starts on its own first day, so there the two smallest ids are needed.
    place = F.row_number().over(Window.partitionBy(*day).orderBy("id"))
    two = (met.filter(F.col("same") > 1).withColumn("_place", place).filter(F.col("_place") <= 2)
           .groupBy(*day).agg(F.min("id").alias("_id1"), F.max("id").alias("_id2")))
    other = F.when(F.col("id") == F.col("_id1"), F.col("_id2")).otherwise(F.col("_id1"))
    # Told by the small stored files alone, Spark would broadcast the many blocks made of them.
    meeting = _meeting(met, met.hint("merge"), same_start=False)
    return (met.join(two, day, "left").join(meeting, INTERVAL, "left")
            .select(F.col("id").alias("rental_id"), "car_id", (F.coalesce("n", F.lit(0)) + F.col("same") - 1).alias("overlaps"),
                    F.least("first", other).alias("first_conflict")))


def booking_conflicts(requests: DataFrame, rentals: DataFrame) -> DataFrame:
    """Valid booking requests whose days overlap a rental of the same car
    that is not cancelled: the number of such rentals and the smallest id.

    Booking only checks the car's status flag, so these requests show where
    a calendar check would have refused or moved a booking.
    """
    asked = booking_checks(requests).filter(F.col("check") == "ok").select("request_id", *INTERVAL)
    return (asked.join(_meeting(asked, _held_days(rentals)), INTERVAL)
            .select("request_id", *INTERVAL, F.col("n").alias("conflicts"), F.col("first").alias("first_conflict")))
