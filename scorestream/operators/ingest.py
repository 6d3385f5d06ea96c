"""Line ingest: validation, parsing and quarantine.

Validation and parsing are column expressions evaluated in the scan's stage, so
a job that only needs valid events reads each line once and never leaves the
JVM.  Invalid lines are kept whole, with where they came from, so that nothing
is silently lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorestream.functions.grammar import is_valid_line, parsed_fields
from scorestream.functions.timefn import event_time_of

EVENT_COLUMNS = ["user_id", "team_id", "score", "ts_ms"]


class InvalidLinesError(ValueError):
    """Raised by strict jobs when the input holds a line that breaks the grammar."""


def with_validity(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add a boolean ``is_valid`` column; nothing else changes."""
    return lines.withColumn("is_valid", is_valid_line(F.col(value)))


def parse_events(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Valid lines as typed events; invalid lines give no row.

    ``keep`` names input columns carried beside the four fields (``line_id`` by
    default when present).
    """
    if keep is None:
        keep = [c for c in ("line_id",) if c in lines.columns]
    fields = parsed_fields(F.col(value))
    return lines.where(is_valid_line(F.col(value))).select(
        *keep, *[fields[name].alias(name) for name in EVENT_COLUMNS]
    )


def validate_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Every line that breaks the grammar, unchanged, for quarantine."""
    return lines.where(~is_valid_line(F.col(value)))


def strict_events(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Parse lines, failing the whole job at execution if any line is invalid.

    The guard sits in a filter (``raise_error`` inside ``where``), which the
    optimizer cannot prune away the way it prunes an unused projection.
    """
    if keep is None:
        keep = [c for c in ("line_id",) if c in lines.columns]
    fields = parsed_fields(F.col(value))
    guarded = lines.where(
        F.when(is_valid_line(F.col(value)), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("invalid score line: "), F.col(value)))
        )
    )
    return guarded.select(*keep, *[fields[name].alias(name) for name in EVENT_COLUMNS])


def with_event_time(events: DataFrame, ts_ms: str = "ts_ms", name: str = "event_time") -> DataFrame:
    """Attach the event-time instant of an epoch-millisecond column."""
    return events.withColumn(name, event_time_of(F.col(ts_ms)))


def split_lines(lines: DataFrame, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """(typed events with line_id, invalid lines unchanged) from one validity pass."""
    flagged = with_validity(lines, value)
    fields = parsed_fields(F.col(value))
    keep = [c for c in ("line_id",) if c in lines.columns]
    events = flagged.where("is_valid").select(*keep, *[fields[n].alias(n) for n in EVENT_COLUMNS])
    invalid = flagged.where(~F.col("is_valid")).drop("is_valid")
    return events, invalid
