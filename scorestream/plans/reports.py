"""Reports on players and teams over the typed score feed, and repairs of the score log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorestream.functions.grammar import is_valid_line, parsed_fields, valid_feed_row
from scorestream.functions.timefn import window_start_of
from scorestream.operators import ingest
from scorestream.operators.totals import keyed_totals, window_totals
from scorestream.plans.batch import run_user_scores_quarantine
from scorestream.session import scratch_dir
from scorestream.sources.lines import scan_lines
from scorestream.sources.sinks import write_table, write_text_lines
from scorestream.sources.tables import SCORE_FEED, read_table

HOUR_MS = 3_600_000
SESSION_GAP_MS = 1_800_000


def _valid_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SCORE_FEED).where(valid_feed_row())


def spammers(events: DataFrame, output: str, numerator: int = 5, denominator: int = 2) -> DataFrame:
    """Users whose total is more than ``numerator / denominator`` times the mean total.

    They are written to ``output`` with their totals.  The comparison multiplies whole numbers
    and so is exact.
    """
    totals = keyed_totals(events, "user_id")
    users, everything = totals.agg(F.count("*"), F.sum(F.col("score").cast("decimal(38,0)"))).first()
    limit = F.lit(numerator * int(everything or 0)).cast("decimal(38,0)")
    write_table(totals.where(F.col("score").cast("decimal(20,0)") * F.lit(denominator * users).cast("decimal(18,0)") > limit), output)
    return events.sparkSession.read.schema(totals.schema).parquet(output)


def spam_free_team_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly team scores without the users who score far above the mean; theirs stand beside."""
    events = _valid_feed(spark, folder)
    found = spammers(events, scratch_dir(spark, "spammers")).select("user_id", F.lit(True).alias("spams"))
    # One row per user, team and hour meets the spammers, not every event.
    hours = events.withColumn("window_start_ms", window_start_of(F.col("ts_ms"), HOUR_MS))
    per_user = keyed_totals(hours, ["user_id", "team_id", "window_start_ms"]).join(found, "user_id", "left")
    spam = F.col("spams").isNotNull()
    scores = per_user.groupBy("team_id", "window_start_ms").agg(
        F.sum(F.when(spam, 0).otherwise(F.col("score"))).alias("score"), F.sum(F.when(spam, F.col("score")).otherwise(0)).alias("spam_score")
    )
    return scores.select("team_id", "window_start_ms", (F.col("window_start_ms") + HOUR_MS).alias("window_end_ms"), "score", "spam_score")


def team_leaderboards(spark: SparkSession, folder: str, places: int = 10) -> DataFrame:
    """The players in the first ``places`` of each team, all ties included.

    Spark keeps the best of every task before it shuffles, so a team's size does not matter.
    """
    totals = keyed_totals(_valid_feed(spark, folder), ["team_id", "user_id"])
    ranked = totals.withColumn("rank", F.rank().over(Window.partitionBy("team_id").orderBy(F.desc("score"))))
    return ranked.where(F.col("rank") <= places).select("team_id", "rank", "user_id", "score")


def play_sessions(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """``(user_id, first_ms, last_ms)``: runs of a user's events less than ``gap_ms`` apart.

    Events in one stretch of ``gap_ms`` on the clock always belong together.  So each stretch is
    first reduced to its ends, and even the busiest user has few rows to put in order.
    """
    stretches = events.groupBy("user_id", window_start_of(F.col("ts_ms"), gap_ms).alias("stretch")).agg(
        F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms")
    )
    order = Window.partitionBy("user_id").orderBy("stretch")
    starts = F.coalesce(F.col("first_ms") - F.lag("last_ms").over(order) >= gap_ms, F.lit(True))
    numbered = stretches.withColumn("starts", starts.cast("int")).withColumn("session", F.sum("starts").over(order))
    return numbered.groupBy("user_id", "session").agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms")).drop("session")


def play_session_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Number and mean length of the play sessions that end in each hour."""
    output = scratch_dir(spark, "play-sessions")
    write_table(play_sessions(_valid_feed(spark, folder)), output)
    ended = spark.read.parquet(output).withColumn("window_start_ms", window_start_of(F.col("last_ms"), HOUR_MS))
    hours = ended.groupBy("window_start_ms").agg(F.count("*").alias("sessions"), F.sum(F.col("last_ms") - F.col("first_ms")).alias("length"))
    return hours.select(
        "window_start_ms", (F.col("window_start_ms") + HOUR_MS).alias("window_end_ms"), "sessions", (F.col("length") / F.col("sessions")).alias("mean_length_ms")
    )


def repaired(value: F.Column) -> F.Column:
    """A line with every run of commas, blanks and no-break spaces as one space, and none at its ends."""
    return F.trim(F.regexp_replace(value, "[, \\t\\n\\x0B\\f\\r\\u00A0]+", " "))


def run_recovery(quarantine: DataFrame, totals: DataFrame, output: str) -> DataFrame:
    """Repairs quarantined lines; returns per user what they add to the stored totals.

    Writes three tables: ``recovered`` (each line's text as delivered beside its fields),
    ``quarantine`` (the lines that stay there) and ``user_totals`` (score with the recovered
    lines).  All follow from the two inputs, which are left as they are, so a repeated run
    writes the same again.
    """
    spark = quarantine.sparkSession
    value = repaired(F.col("value"))
    fields = [column.alias(name) for name, column in parsed_fields(value).items()]
    write_table(quarantine.where(is_valid_line(value)).select("*", *fields), f"{output}/recovered")
    write_table(quarantine.where(~is_valid_line(value)), f"{output}/quarantine")
    recovered = spark.read.parquet(f"{output}/recovered")
    added = recovered.groupBy("user_id").agg(F.count("*").alias("recovered_lines"), F.sum(F.col("score").cast("long")).alias("added"))
    both = totals.select("user_id", F.col("score").alias("old_score")).join(added, "user_id", "full")
    score = F.coalesce("old_score", F.lit(0)) + F.coalesce("added", F.lit(0))
    write_table(both.select("user_id", "recovered_lines", "old_score", score.alias("score")), f"{output}/user_totals")
    return spark.read.parquet(f"{output}/user_totals").where("recovered_lines is not null")


def recover_quarantined_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose totals grow by lines with faulty separators, before and after."""
    output = scratch_dir(spark, "recover_quarantined_scores")
    totals, quarantine = run_user_scores_quarantine(scan_lines(spark, folder), f"{output}/first-pass")
    return run_recovery(quarantine, totals, output)


def run_time_ordering(lines: DataFrame, output: str) -> DataFrame:
    """The valid lines in order of event time, ties by ``line_id``: ``position, line_id, value``.

    Writes them as text files to ``output/lines``, whose names sort in that order, and the
    invalid lines to ``output/quarantine``.  Tasks sort ranges of the time line, and a row's
    position is its place in its range after the sizes of the ranges before.
    """
    spark = lines.sparkSession
    write_table(ingest.validate_lines(lines), f"{output}/quarantine")
    valid = lines.where(is_valid_line(F.col("value"))).select("line_id", "value", parsed_fields(F.col("value"))["ts_ms"].alias("ts_ms"))
    ordered = valid.repartitionByRange("ts_ms", "line_id").sortWithinPartitions("ts_ms", "line_id")
    # The id counts up from 0 within each task, whose number is in the bits from 33 on.
    write_table(ordered.select("line_id", "value", F.monotonically_increasing_id().alias("place")), f"{output}/ordered")
    placed = spark.read.parquet(f"{output}/ordered").withColumn("part", F.shiftright("place", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = placed.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    write_text_lines(placed.repartitionByRange("place").sortWithinPartitions("place").select("value"), f"{output}/lines")
    position = F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.join(starts, "part").select(position.alias("position"), "line_id", "value")


def time_ordered_score_log(spark: SparkSession, folder: str) -> DataFrame:
    """The whole score log in event-time order, for backfills of streams that drop late lines."""
    return run_time_ordering(scan_lines(spark, folder), scratch_dir(spark, "time_ordered_score_log"))
