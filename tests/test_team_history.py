"""The history of players' teams, with made-up events."""

import pytest

from scorestream.plans import team_history
from scorestream.plans.streams_sql import PLAYER_TEAM_STAYS_SQL
from scorestream.streaming import runner
from tests.conftest import duck_views, rows
from tests.test_upserts import stop_after_first

HOUR = 3_600_000
FEED = "user_id long, team_id int, score int, ts_ms long, batch_no int"


def stays(df):
    return sorted(((r.user_id, r.from_ms, r.to_ms, r.team_id) for r in df.collect()), key=lambda r: r[:2])


def test_late_events_split_move_and_join_stays_also_after_a_stop(spark, tmp_path, monkeypatch):
    events = [(1, 5, 1, 10, 0), (1, 5, 1, 3 * HOUR, 0), (2, 7, 1, 20, 0), (2, 8, 1, 30, 0), (2, 7, 1, 5 * HOUR, 0), (3, 1, 1, 9, 0)]
    events += [(3, None, 1, 1, 0), (3, 2, None, 1, 0), (3, 2, 1, None, 0), (3, 2, 1, 0, 0), (4, 3, 1, 8, 0)]
    # One event splits a stay, one replaces the only event of a stay and so joins its neighbours.
    events += [(1, 6, 1, HOUR, 1), (1, 6, 1, HOUR, 1), (2, 7, 1, 30, 1), (3, 1, 1, 4, 1)]
    spark.createDataFrame(events, FEED).write.parquet(f"{tmp_path}/score_feed.parquet")
    history = lambda: stays(team_history.player_team_history(spark, str(tmp_path), f"{tmp_path}/run", batches_at_once=1))
    with monkeypatch.context() as stopped:
        drain = runner.drain
        stopped.setattr(runner, "drain", lambda *args, **options: stop_after_first(drain, *args, **options))
        with pytest.raises(TimeoutError):
            history()
    first = spark.read.parquet(f"{tmp_path}/run/history/table/v=0")
    assert stays(first) == [(1, 10, None, 5), (2, 20, 30, 7), (2, 30, 5 * HOUR, 8), (2, 5 * HOUR, None, 7), (3, 9, None, 1), (4, 8, None, 3)]
    revised = [(1, 10, HOUR, 5), (1, HOUR, 3 * HOUR, 6), (1, 3 * HOUR, None, 5), (2, 20, None, 7), (3, 4, None, 1), (4, 8, None, 3)]
    assert [history(), history()] == [revised, revised]
    # Each micro-batch has stored its own moments only.
    stored = spark.read.parquet(f"{tmp_path}/run/moments/changes").groupBy("batch_id").count()
    assert rows(stored) == [(0, 7), (1, 3)]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_the_stored_history_equals_one_over_the_whole_feed(spark, data_root, tables):
    want = duck_views(f"{data_root}/{tables}").sql(PLAYER_TEAM_STAYS_SQL).fetchall()
    got = stays(team_history.player_team_history(spark, f"{data_root}/{tables}", batches_at_once=100))
    assert got == sorted(((u, a, b, t) for u, t, a, b in want), key=lambda r: r[:2]) and got
