"""Reference SQL (DuckDB dialect) for the replayed feed streams, used by the tests.

Arrival batches are the ``batch_no`` values of the feed.  ``m`` is the highest
valid event time in the batches before a batch (null for the first).
"""

FEED_BATCHES_CTE = """
valid_feed AS (
    SELECT * FROM score_feed
    WHERE team_id IS NOT NULL AND score IS NOT NULL AND ts_ms IS NOT NULL
),
batch_max AS (SELECT batch_no, max(ts_ms) AS mx FROM valid_feed GROUP BY batch_no),
batches AS (SELECT DISTINCT batch_no FROM score_feed),
batch_m AS (
    SELECT b.batch_no, (SELECT max(x.mx) FROM batch_max x WHERE x.batch_no < b.batch_no) AS m
    FROM batches b
),
feed_windows AS (
    SELECT v.*, (floor(v.ts_ms / 3600000) * 3600000)::BIGINT AS ws, bm.m
    FROM valid_feed v JOIN batch_m bm USING (batch_no)
)
"""

FINAL_HOURLY_TEAM_TOTALS_SQL = (
    "WITH" + FEED_BATCHES_CTE
    + """,
admitted AS (SELECT * FROM feed_windows WHERE m IS NULL OR ws + 3600000 > m),
reached AS (SELECT max(m) AS top FROM batch_m)
SELECT team_id, ws AS window_start_ms, ws + 3600000 AS window_end_ms, sum(score)::BIGINT AS score
FROM admitted, reached
WHERE top >= ws + 3600000
GROUP BY ALL
"""
)

LATENESS_BOUNDED_TEAM_TOTALS_SQL = (
    "WITH" + FEED_BATCHES_CTE
    + """
SELECT team_id, ws AS window_start_ms, ws + 3600000 AS window_end_ms, sum(score)::BIGINT AS score
FROM feed_windows
WHERE m IS NULL OR ws + 3600000 + 7200000 > m
GROUP BY ALL
"""
)

DROPPED_LATE_ROWS_SQL = (
    "WITH" + FEED_BATCHES_CTE
    + """
SELECT delivery_id, user_id, team_id, score, ts_ms, batch_no, ws AS window_start_ms, m AS m_ms
FROM feed_windows
WHERE m IS NOT NULL AND ws + 3600000 + 7200000 <= m
"""
)

LATE_DROP_REPORT_SQL = (
    "WITH" + FEED_BATCHES_CTE
    + """
SELECT team_id, ws AS window_start_ms, ws + 3600000 AS window_end_ms,
       count(*)::BIGINT AS dropped_rows, sum(score)::BIGINT AS dropped_score
FROM feed_windows
WHERE m IS NOT NULL AND ws + 3600000 + 7200000 <= m
GROUP BY ALL
"""
)

RUNNING_USER_TOTALS_SQL = (
    "WITH" + FEED_BATCHES_CTE
    + "SELECT user_id, sum(score)::BIGINT AS score FROM valid_feed GROUP BY user_id"
)

WATERMARK_PROGRESS_SQL = (
    "WITH" + FEED_BATCHES_CTE
    + """,
per_batch AS (
    SELECT f.batch_no,
           count(*)::BIGINT AS rows,
           count(*) FILTER (WHERE f.team_id IS NOT NULL AND f.score IS NOT NULL AND f.ts_ms IS NOT NULL)::BIGINT AS valid_rows,
           count(*) FILTER (WHERE f.team_id IS NOT NULL AND f.score IS NOT NULL AND f.ts_ms IS NOT NULL
                            AND bm.m IS NOT NULL AND f.ts_ms < bm.m)::BIGINT AS behind_rows
    FROM score_feed f JOIN batch_m bm USING (batch_no)
    GROUP BY f.batch_no
)
SELECT p.batch_no, p.rows, p.valid_rows,
       (SELECT max(x.mx) FROM batch_max x WHERE x.batch_no <= p.batch_no) AS max_ts_ms,
       p.behind_rows
FROM per_batch p
"""
)

INGESTED_FEED_SQL = (
    "WITH" + FEED_BATCHES_CTE
    + "SELECT delivery_id, user_id, team_id, score, ts_ms, batch_no FROM valid_feed"
)

# The accumulating pane sequence: per window, EARLY/LATE panes for each batch
# that admits rows, and one ON_TIME pane at the first batch whose m reaches the
# window end when rows were admitted before it.
HOURLY_TEAM_PANES_SQL = (
    "WITH" + FEED_BATCHES_CTE
    + """,
admitted AS (SELECT * FROM feed_windows WHERE m IS NULL OR ws + 3600000 + 7200000 > m),
adds AS (
    SELECT team_id, ws, batch_no, any_value(m) AS m, sum(score)::BIGINT AS added
    FROM admitted GROUP BY team_id, ws, batch_no
),
closes AS (
    SELECT w.team_id, w.ws,
           (SELECT min(bm.batch_no) FROM batch_m bm WHERE bm.m >= w.ws + 3600000) AS close_batch
    FROM (SELECT DISTINCT team_id, ws FROM adds) w
),
on_time AS (
    SELECT c.team_id, c.ws, c.close_batch AS batch_no, 0::BIGINT AS added, 'ON_TIME' AS timing, 0 AS kind
    FROM closes c
    WHERE c.close_batch IS NOT NULL
      AND EXISTS (SELECT 1 FROM adds a WHERE a.team_id = c.team_id AND a.ws = c.ws AND a.batch_no < c.close_batch)
),
fires AS (
    SELECT team_id, ws, batch_no, added,
           CASE WHEN m IS NOT NULL AND m >= ws + 3600000 THEN 'LATE' ELSE 'EARLY' END AS timing, 1 AS kind
    FROM adds
),
panes AS (SELECT * FROM on_time UNION ALL SELECT * FROM fires)
SELECT team_id, ws AS window_start_ms, ws + 3600000 AS window_end_ms, batch_no,
       (row_number() OVER w - 1)::INTEGER AS pane_index,
       (sum(added) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS score,
       timing
FROM panes
WINDOW w AS (PARTITION BY team_id, ws ORDER BY batch_no, kind)
"""
)

DISCARDING_HOURLY_TEAM_PANES_SQL = (
    "WITH" + FEED_BATCHES_CTE
    + """,
admitted AS (SELECT * FROM feed_windows WHERE m IS NULL OR ws + 3600000 + 7200000 > m),
adds AS (
    SELECT team_id, ws, batch_no, any_value(m) AS m, sum(score)::BIGINT AS added
    FROM admitted GROUP BY team_id, ws, batch_no
),
closes AS (
    SELECT w.team_id, w.ws,
           (SELECT min(bm.batch_no) FROM batch_m bm WHERE bm.m >= w.ws + 3600000) AS close_batch
    FROM (SELECT DISTINCT team_id, ws FROM adds) w
),
on_time AS (
    SELECT c.team_id, c.ws, c.close_batch AS batch_no, 0::BIGINT AS added, 'ON_TIME' AS timing, 0 AS kind
    FROM closes c
    WHERE c.close_batch IS NOT NULL
      AND EXISTS (SELECT 1 FROM adds a WHERE a.team_id = c.team_id AND a.ws = c.ws AND a.batch_no < c.close_batch)
),
fires AS (
    SELECT team_id, ws, batch_no, added,
           CASE WHEN m IS NOT NULL AND m >= ws + 3600000 THEN 'LATE' ELSE 'EARLY' END AS timing, 1 AS kind
    FROM adds
),
panes AS (SELECT * FROM on_time UNION ALL SELECT * FROM fires)
SELECT team_id, ws AS window_start_ms, ws + 3600000 AS window_end_ms, batch_no,
       (row_number() OVER w - 1)::INTEGER AS pane_index, added AS score, timing
FROM panes
WINDOW w AS (PARTITION BY team_id, ws ORDER BY batch_no, kind)
"""
)


def _only(timing: str) -> str:
    return (
        "SELECT team_id, window_start_ms, window_end_ms, batch_no, pane_index, score FROM ("
        + HOURLY_TEAM_PANES_SQL
        + f") WHERE timing = '{timing}'"
    )


EARLY_PANES_SQL = _only("EARLY")
ON_TIME_PANES_SQL = _only("ON_TIME")
LATE_PANES_SQL = _only("LATE")

# The pane that each window showed last.
LATEST_PANES_SQL = f"""
SELECT team_id, window_start_ms, window_end_ms, score, timing, pane_index
FROM ({HOURLY_TEAM_PANES_SQL})
QUALIFY row_number() OVER (PARTITION BY team_id, window_start_ms ORDER BY pane_index DESC) = 1
"""

DISTINCT_EVENTS_SQL = """
SELECT user_id, team_id, score, ts_ms, CAST(min(batch_no) AS INTEGER) AS batch_no FROM score_feed
WHERE team_id IS NOT NULL AND score IS NOT NULL AND ts_ms IS NOT NULL
GROUP BY user_id, team_id, score, ts_ms
"""

PLAYER_TEAM_STAYS_SQL = """
WITH moments AS (
    SELECT user_id, ts_ms, min(team_id) AS team_id FROM score_feed
    WHERE team_id IS NOT NULL AND score IS NOT NULL AND ts_ms <> 0
    GROUP BY user_id, ts_ms
),
starts AS (
    SELECT * FROM moments
    QUALIFY lag(team_id) OVER (PARTITION BY user_id ORDER BY ts_ms) IS DISTINCT FROM team_id
)
SELECT user_id, team_id, ts_ms AS from_ms, lead(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) AS to_ms
FROM starts
"""
