"""Which team each player belonged to and when, kept current as late events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorestream.functions.grammar import valid_feed_row
from scorestream.plans.streams import HOUR_MS, SCORE_FEED
from scorestream.session import scratch_dir
from scorestream.sources.replay import replay_stream, stage_arrivals, state_partitions
from scorestream.sources.tables import read_table
from scorestream.sources.versions import VersionedTable
from scorestream.streaming import runner

MOMENTS = "user_id long, ts_ms long, team_id int"
STAYS = "user_id long, team_id int, from_ms long, to_ms long"


def team_moments(events: DataFrame) -> DataFrame:
    """The team of each player at each event time; of several teams, the smallest id."""
    return events.groupBy("user_id", "ts_ms").agg(F.min("team_id").alias("team_id"))


def team_stays(moments: DataFrame) -> DataFrame:
    """Unbroken runs of one team in each player's moments, each up to the start of the next.

    Moments are put in order hour by hour, and only one row per hour is compared over a
    player's whole time, so a player may have any share of the events.
    """
    hour = ["user_id", "hour"]
    within, across = Window.partitionBy(*hour).orderBy("ts_ms"), Window.partitionBy("user_id").orderBy("hour")
    rows = moments.withColumn("hour", F.floor(F.col("ts_ms") / HOUR_MS))
    last = rows.groupBy(*hour).agg(F.max_by("team_id", "ts_ms").alias("last_team"))
    before = last.select(*hour, F.lag("last_team").over(across).alias("team_before"))
    previous = F.coalesce(F.lag("team_id").over(within), "team_before")
    starts = rows.join(before, hour).withColumn("previous", previous).where(~F.col("team_id").eqNullSafe(F.col("previous")))
    first = starts.groupBy(*hour).agg(F.min("ts_ms").alias("first_start"))
    after = first.select(*hour, F.lead("first_start").over(across).alias("start_after"))
    end = F.coalesce(F.lead("ts_ms").over(within), "start_after")
    return starts.join(after, hour).select("user_id", "team_id", F.col("ts_ms").alias("from_ms"), end.alias("to_ms"))


def player_team_history(spark: SparkSession, folder: str, run: str | None = None, batches_at_once: int = 24) -> DataFrame:
    """``(user_id, team_id, from_ms, to_ms)``: the stored stays after the whole feed.

    The feed arrives ``batches_at_once`` batches at a time.  Each micro-batch stores its own moments
    beside those of earlier ones, and works out anew the stays of the players it names, since a late
    event may split, move or join them; all others keep theirs.  Rows with a missing field or
    an unset clock (time 0) are skipped.  Called again with the ``run`` of a stopped job, it
    goes on where that ended.
    """
    run = run or scratch_dir(spark, "player_team_history")
    feed = read_table(spark, folder, SCORE_FEED).withColumn("arrival", F.floor(F.col("batch_no") / batches_at_once))
    staged = stage_arrivals(feed, "arrival", f"{run}/arrivals")
    moments = VersionedTable(spark, f"{run}/moments", MOMENTS, MOMENTS)
    history = VersionedTable(spark, f"{run}/history", STAYS, STAYS)

    def revise(events: DataFrame, batch_id: int) -> None:
        moments.add(team_moments(events), batch_id)
        players = moments.added(batch_id, batch_id).select("user_id").distinct()
        known = team_moments(moments.added(0, batch_id).join(players, "user_id", "left_semi")).persist()
        try:
            revised = team_stays(known)
            others = history.read(history.version(before=batch_id)).join(players, "user_id", "left_anti")
            history.replace(others.select(revised.columns).union(revised), batch_id)
        finally:
            known.unpersist()

    events = replay_stream(spark, staged).where(valid_feed_row() & (F.col("ts_ms") != 0))
    runner.drain(events, f"{run}/checkpoint", "append", revise, partitions=state_partitions(spark, staged))
    return history.read(history.version())
