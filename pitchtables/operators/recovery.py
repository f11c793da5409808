"""How long injuries last, whether they come back, and what was played before them.

As in ``absences``, records are summed up per day before anything is put in order, so a window
holds at most one row a day, however many records a player or type of injury has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def share_out(records: DataFrame, key: str) -> DataFrame:
    """Kaplan-Meier estimate of the share still out: ``key, days, n_at_risk, n_returned, share_out``.

    Takes ``date_from`` and ``date_until``. An injury without an end is known to have lasted until
    the latest ``date_from`` of all records, and is at risk up to then. There is one row for each
    number of days after which an injury ended.
    """
    latest = records.agg(F.max("date_from")).scalar()
    lasted = records.select(key, "date_until", F.date_diff(F.coalesce("date_until", latest), "date_from").alias("days"))
    per_day = lasted.groupBy(key, "days").agg(F.count(F.lit(1)).alias("n"), F.count("date_until").alias("n_returned"))
    group = Window.partitionBy(key)
    at_risk = per_day.withColumn("n_at_risk", F.sum("n").over(group.orderBy(F.desc("days")))).where("n_returned > 0")
    return at_risk.select(key, "days", "n_at_risk", "n_returned",
                          F.product(1 - F.col("n_returned") / F.col("n_at_risk")).over(group.orderBy("days")).alias("share_out"))


def recurrences(records: DataFrame) -> DataFrame:
    """``line_no, player_id, date_from, n_before, days_since_return`` of every record.

    Takes those columns and ``injury, date_until``. ``n_before`` counts the player's records of the
    same injury that began before this one and had ended by its first day, ``days_since_return`` is
    the time since the last of them. A record without an injury text has none before it.
    """
    keys = ["player_id", "injury", "day"]
    one_day = F.col("date_from") == F.col("date_until")
    # What began and ended on the very day doesn't come before it, but before all later days.
    ends = records.where(F.col("date_until").isNotNull()).select(
        "player_id", "injury", F.col("date_until").alias("day"), F.when(one_day, 0).otherwise(1).alias("n"), F.lit(1).alias("later"))
    asked = records.select("player_id", "injury", F.col("date_from").alias("day"), F.lit(0), F.lit(0))
    days = ends.union(asked).where(F.col("injury").isNotNull()).groupBy(keys).agg(F.sum("n").alias("n"), F.sum("later").alias("later"))
    earlier = Window.partitionBy("player_id", "injury").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    found = days.select(
        *keys, (F.coalesce(F.sum("later").over(earlier), F.lit(0)) + F.col("n")).alias("n_before"),
        F.when(F.col("n") > 0, F.col("day")).otherwise(F.max(F.when(F.col("later") > 0, F.col("day"))).over(earlier)).alias("last"))
    return (records.withColumn("day", F.col("date_from")).join(found, keys, "left")
            .select("line_no", "player_id", "date_from", F.coalesce("n_before", F.lit(0)).cast("long").alias("n_before"),
                    F.date_diff("date_from", "last").alias("days_since_return")))


def exposure(minutes: DataFrame, records: DataFrame) -> DataFrame:
    """Minutes and new injuries of a player between neighbouring fetches of a page.

    Takes the season's minutes as each fetch gave them (``url, page_id, fetched_at, player_id,
    minutes``; fetches without a number are skipped) and injury records (``player_id, date_from``).
    Returns ``url, player_id, page_id, day_from, day_to, minutes, n_injuries``; ``page_id`` is the
    later fetch, and injuries count from the day after ``day_from`` to ``day_to``.
    """
    seen = minutes.where(F.col("minutes").isNotNull()).withColumn("day", F.to_date("fetched_at"))
    starts = records.select("player_id", F.col("date_from").alias("day"), F.lit(1).alias("n"), F.lit(0).alias("asked"))
    days = (starts.union(seen.select("player_id", "day", F.lit(0), F.lit(1)))
            .groupBy("player_id", "day").agg(F.sum("n").alias("n"), F.max("asked").alias("asked")))
    so_far = (days.withColumn("injuries", F.sum("n").over(Window.partitionBy("player_id").orderBy("day")))
              .where("asked = 1").select("player_id", "day", "injuries"))
    fetches = seen.join(so_far, ["player_id", "day"]).select(
        "url", "player_id", "day", F.struct("fetched_at", "page_id", "day", "minutes", "injuries").alias("at"))

    # A page may be fetched without end, so fetches are put in order within a day, and days by their last fetch.
    keys = ["url", "player_id", "day"]
    last = fetches.groupBy(keys).agg(F.max("at").alias("at"))
    day_before = last.select(*keys, F.lag("at").over(Window.partitionBy("url", "player_id").orderBy("day")).alias("day_before"))
    pairs = (fetches.withColumn("before", F.lag("at").over(Window.partitionBy(keys).orderBy("at")))
             .join(day_before, keys).withColumn("before", F.coalesce("before", "day_before")).where(F.col("before").isNotNull()))
    return pairs.select("url", "player_id", "at.page_id", F.col("before.day").alias("day_from"), F.col("at.day").alias("day_to"),
                        (F.col("at.minutes") - F.col("before.minutes")).alias("minutes"),
                        (F.col("at.injuries") - F.col("before.injuries")).alias("n_injuries"))
