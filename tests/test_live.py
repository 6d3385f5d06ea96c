"""Live jobs over a folder of made-up text logs, with periods of about a second."""

import time
from datetime import timedelta

import pytest

from scorestream.plans import live
from scorestream.streaming.live_panes import live_window_panes
from scorestream.streaming.periodic import periodic_totals
from scorestream.sources.lines import stream_text_lines
from scorestream.streaming import runner

SECOND = timedelta(seconds=1)
HOUR = 3_600_000
BASE = 472_000 * HOUR


def write_log(folder, name, *lines):
    folder.mkdir(exist_ok=True)
    (folder / f".{name}").write_bytes("".join(f"{line}\n" for line in lines).encode())
    (folder / f".{name}").rename(folder / name)


def wait_for(queries, found, timeout_s=90):
    """Polls until ``found()`` is true while the queries run."""
    end = time.time() + timeout_s
    while not found():
        for query in queries:
            if query.exception():
                raise query.exception()
        assert time.time() < end, "the live run did not get there in time"
        time.sleep(0.3)


def emitted(spark, path, *columns):
    if not list(path.glob("batch_id=*/_SUCCESS")):
        return []
    return [tuple(r) for r in spark.read.parquet(*[str(p.parent) for p in path.glob("batch_id=*/*.parquet")]).select(*columns).distinct().collect()]


def test_panes_fire_on_their_own_periods(spark, tmp_path):
    logs, run = tmp_path / "logs", tmp_path / "run"
    write_log(logs, "a.log", f"1 10 5 {BASE + 1}", "user team score timestamp", f"2 10 2 {BASE + 2}\r")
    queries = live.start_team_panes(spark, str(logs), str(run), SECOND, SECOND, every="500 milliseconds")

    def panes():
        return sorted(emitted(spark, run / "panes", "pane_index", "timing", "score", "team_id"))

    try:
        wait_for(queries, lambda: len(panes()) >= 2)  # the second is a repeat: nothing was added
        write_log(logs, "b.log", f"1 99 0 {BASE + HOUR}")
        wait_for(queries, lambda: "ON_TIME" in [p[1] for p in panes() if p[3] == 10])
        write_log(logs, "c.log", f"1 10 3 {BASE + 3}")
        wait_for(queries, lambda: "LATE" in [p[1] for p in panes() if p[3] == 10])
    finally:
        for query in queries:
            query.stop()
    found = [p[:3] for p in panes() if p[3] == 10]
    assert [p[0] for p in found] == list(range(len(found)))
    assert found[0] == (0, "EARLY", 7) and found[1] == (1, "EARLY", 7)
    assert {p[1:] for p in found} == {("EARLY", 7), ("ON_TIME", 7), ("LATE", 10)}
    assert [p[1] for p in found][-2:] == ["ON_TIME", "LATE"]
    assert [r.value for r in spark.read.parquet(f"{run}/quarantine").collect()] == ["user team score timestamp"]


def test_unchanged_totals_are_emitted_again_also_after_a_restart(spark, tmp_path):
    logs, run = tmp_path / "logs", tmp_path / "run"
    write_log(logs, "a.log", f"7 4 5 {BASE + 9}", f"7 3 2 {BASE + 9}", f"7 8 1 {BASE + 10}")

    def totals():
        written = len(list((run / "totals").glob("batch_id=*/*.parquet")))
        return emitted(spark, run / "totals", "value"), written

    for score in (8, 10):
        queries = live.start_user_totals(spark, str(logs), str(run), SECOND, every="500 milliseconds")
        line = (f"User: 7 Team: 3 Score: {score} Timestamp: {BASE + 9}",)
        try:
            wait_for(queries, lambda: line in totals()[0])
            if score == 8:
                seen = spark.read.parquet(f"{run}/totals").count()
                wait_for(queries, lambda: spark.read.parquet(f"{run}/totals").count() > seen)
        finally:
            for query in queries:
                query.stop()
        write_log(logs, "b.log", f"7 1 2 {BASE + 11}")


def test_negative_periods_are_rejected_before_a_query_starts(spark, tmp_path):
    stream = spark.readStream.schema("user_id long, team_id int, score int, ts_ms long").parquet(str(tmp_path))
    with pytest.raises(ValueError):
        live_window_panes(stream, early_every=-SECOND)
    with pytest.raises(ValueError):
        periodic_totals(stream, period=-SECOND)


def test_a_text_stream_takes_up_new_files_once(spark, tmp_path):
    logs = tmp_path / "logs"
    texts = {"a.log": ["x\r", "", "\ty ", "x\r"], "b.log": [], "c.log": ["\x0bé 漢"]}
    write_log(logs, "a.log", *texts["a.log"])
    for name in ("b.log", "c.log"):
        runner.drain(stream_text_lines(spark, str(logs)), f"{tmp_path}/ck", path=f"{tmp_path}/out")
        write_log(logs, name, *texts[name])
    runner.drain(stream_text_lines(spark, str(logs)), f"{tmp_path}/ck", path=f"{tmp_path}/out")
    got = sorted((r.file_name.rsplit("/", 1)[1], r.value) for r in spark.read.parquet(f"{tmp_path}/out").collect())
    assert got == sorted((name, value) for name, values in texts.items() for value in values)
