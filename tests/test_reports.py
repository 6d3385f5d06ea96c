"""Player and team reports against reference SQL and hand-written rows (made up for the tests)."""

import os

import pytest

from scorestream.plans import reports, reports_sql
from tests.conftest import duck_views, rows

CASES = [
    (reports.spam_free_team_scores, reports_sql.SPAM_FREE_TEAM_SCORES_SQL),
    (reports.team_leaderboards, reports_sql.TEAM_LEADERBOARDS_SQL),
    (reports.play_session_lengths, reports_sql.PLAY_SESSION_LENGTHS_SQL),
    (reports.recover_quarantined_scores, reports_sql.RECOVERED_USER_SCORES_SQL),
    (reports.time_ordered_score_log, reports_sql.TIME_ORDERED_LINES_SQL),
]
HOUR, MINUTE = 3_600_000, 60_000


def ordered(found):
    return sorted((tuple(r) for r in found), key=lambda r: tuple((x is None, x) for x in r))


@pytest.mark.parametrize("subset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reports_match_sql(spark, data_root, subset, job, sql):
    folder = os.path.join(data_root, subset)
    if not os.path.isdir(folder):
        pytest.skip(f"no {subset} tables")
    assert ordered(job(spark, folder).collect()) == ordered(duck_views(folder).execute(sql).fetchall())


@pytest.fixture
def feed(spark, tmp_path):
    def write(*events):
        made = spark.createDataFrame(list(events), "user_id long, team_id int, score int, ts_ms long")
        made.write.parquet(f"{tmp_path}/score_feed.parquet")
        return str(tmp_path)

    return write


def test_two_and_a_half_times_the_mean_is_no_spam(spark, feed):
    # The totals 50, 10, 10 and 10 have a mean of 20; a fifth user without a team does not count.
    folder = feed((1, 7, 50, 5), (2, 7, 10, 5), (3, 7, 10, HOUR), (4, 8, 10, 5), (5, None, 900, 5))
    assert rows(reports.spam_free_team_scores(spark, folder)) == [(7, 0, HOUR, 60, 0), (7, HOUR, 2 * HOUR, 10, 0), (8, 0, HOUR, 10, 0)]


def test_more_than_that_is_spam(spark, feed):
    folder = feed((1, 7, 51, 5), (2, 7, 10, 5), (3, 8, 10, 5), (4, 8, 10, 5))
    assert rows(reports.spam_free_team_scores(spark, folder)) == [(7, 0, HOUR, 10, 51), (8, 0, HOUR, 20, 0)]


def test_all_ties_at_the_last_place_are_listed(spark, feed):
    folder = feed(*[(user, 1, 100 - min(user, 10), 0) for user in range(1, 14)], (50, 1, 1, 0), (50, 2, -3, 0))
    found = rows(reports.team_leaderboards(spark, folder))
    assert [r[:3] for r in found] == [*[(1, min(user, 10), user) for user in range(1, 14)], (2, 1, 50)]


def test_a_break_of_half_an_hour_ends_a_session(spark, feed):
    times = [0, 29 * MINUTE, 58 * MINUTE, 88 * MINUTE, 88 * MINUTE, 118 * MINUTE - 1]
    events = spark.createDataFrame([(1, t) for t in times] + [(2, -5)], "user_id long, ts_ms long")
    assert rows(reports.play_sessions(events)) == [(1, 0, 58 * MINUTE), (1, 88 * MINUTE, 118 * MINUTE - 1), (2, -5, -5)]


def test_repaired_lines_leave_the_quarantine(spark, tmp_path):
    values = [" 1 2 3 4", "1,2,,5 4,", "9 2 1 4,", "a 2 3 4", "1 2 3"]
    quarantine = spark.createDataFrame([(i, "a.log", i, v) for i, v in enumerate(values)], "line_id long, file_name string, line_no int, value string")
    totals = spark.createDataFrame([(1, 10), (3, 30)], "user_id long, score long")
    for _ in range(2):  # a repeated run changes nothing
        assert rows(reports.run_recovery(quarantine, totals, str(tmp_path))) == [(1, 2, 10, 18), (9, 1, None, 1)]
        assert rows(spark.read.parquet(f"{tmp_path}/quarantine").select("value")) == [("1 2 3",), ("a 2 3 4",)]
        assert rows(spark.read.parquet(f"{tmp_path}/recovered").select("value", "score")) == [(v, s) for v, s in sorted(zip(values, (3, 5, 1)))]
        assert rows(spark.read.parquet(f"{tmp_path}/user_totals").select("user_id", "score")) == [(1, 18), (3, 30), (9, 1)]


def test_ordered_files_read_in_order_of_their_names(spark, tmp_path):
    values = [f"1 1 1 {t}" for t in (10, 9, -4, "+5", 5, 300, 9)] + ["bad"]
    lines = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string").repartition(3)
    found = rows(reports.run_time_ordering(lines, str(tmp_path)))
    assert found == [(i + 1, line, values[line]) for i, line in enumerate([2, 3, 4, 1, 6, 0, 5])]
    assert "".join(p.read_text() for p in sorted((tmp_path / "lines").glob("part-*"))) == "".join(f"{r[2]}\n" for r in found)
    assert [r.value for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()] == ["bad"]
