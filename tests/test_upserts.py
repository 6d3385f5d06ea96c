"""Stored tables kept current by batches, files and days, with made-up rows."""

import datetime

import pytest

from scorestream.plans import  streams
from tests.conftest import rows

LINE = "line_id long, file_name string, line_no int, value string"


def log(spark, folder, files):
    """Tables of log lines: ``files`` maps a name to its time of modification and its lines."""
    lines = [(100 * i + k, name, k, v) for i, (name, (_, values)) in enumerate(files.items()) for k, v in enumerate(values, 1)]
    spark.createDataFrame(lines, LINE).write.mode("overwrite").parquet(f"{folder}/score_lines.parquet")
    made = [(name, datetime.datetime.fromisoformat(at)) for name, (at, _) in files.items()]
    spark.createDataFrame(made, "file_name string, modified_at timestamp").write.mode("overwrite").parquet(f"{folder}/log_files.parquet")
    return str(folder)


FILES = {
    "logs/b.log": ("2024-06-03T10:20:00", ["1 5 10 700", "user team score", "2 5 1 100"]),
    "logs/a.log": ("2024-06-03T10:20:00", ["1 9 5 700", "1 7 1 800\r"]),
    "logs/c.log": ("2024-06-04T00:00:00", ["2 4 -3 50", "3 1 2 1"]),
}


def test_an_event_is_kept_once_also_after_a_restart(spark, tmp_path):
    schema = "delivery_id long, user_id long, team_id int, score int, ts_ms long, batch_no int"
    first = [(1, 1, 2, 3, 0, 0), (1, 1, 2, 3, 0, 0), (2, 1, 2, 4, 0, 0), (3, 1, None, 4, 0, 0)]
    later = [(4, 1, 2, 3, 0, 7), (5, 1, 2, 3, 9, 7), (6, 1, 2, None, 9, 8)]
    spark.createDataFrame(first + later, schema).write.parquet(f"{tmp_path}/score_feed.parquet")
    # The later batches are staged, but the first run is stopped before it reaches them.
    writer = streams.runner.drain
    streams.runner.drain = lambda stream, checkpoint, *args, **options: stop_after_first(writer, stream, checkpoint, *args, **options)
    try:
        with pytest.raises(TimeoutError):
            streams.deduplicate_score_feed(spark, str(tmp_path), f"{tmp_path}/run")
    finally:
        streams.runner.drain = writer
    found = rows(streams.deduplicate_score_feed(spark, str(tmp_path), f"{tmp_path}/run"))
    assert found == [(1, 2, 3, 0, 0), (1, 2, 3, 9, 7), (1, 2, 4, 0, 0)]
    assert rows(spark.read.parquet(f"{tmp_path}/run/quarantine").select("delivery_id")) == [(3,), (6,)]


def stop_after_first(drain, stream, checkpoint, *args, **options):
    query = streams.runner.start(stream, checkpoint, *args, **options)
    while query.isActive and not query.recentProgress:
        pass
    query.stop()
    raise TimeoutError("stopped for the test")
