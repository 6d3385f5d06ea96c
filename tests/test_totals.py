from scorestream.operators import ingest, totals
from tests.conftest import rows

# Made-up score lines covering both sides of window edges, a negative score and
# a user who changes team.
LINES = [
    "1 10 5 1000",
    "2 10 7 5000",
    "3 20 4 19999",
    "1 10 3 20000",
    "3 20 -2 39999",
    "1 20 6 3599999",
    "2 10 1 3600000",
]


def events(spark, lines=LINES):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id long, value string")
    return ingest.parse_events(df)


def test_window_edges_20s(spark):
    out = totals.window_totals(events(spark), "team_id", "score", 20_000)
    got = rows(out.select("team_id", "window_start_ms", "score"))
    assert got == [(10, 0, 12), (10, 20000, 3), (10, 3600000, 1), (20, 0, 4), (20, 20000, -2), (20, 3580000, 6)]


def test_window_edges_1h(spark):
    out = totals.window_totals(events(spark), "team_id", "score", 3_600_000)
    assert rows(out.select("team_id", "window_start_ms", "score")) == [(10, 0, 15), (10, 3600000, 1), (20, 0, 8)]
