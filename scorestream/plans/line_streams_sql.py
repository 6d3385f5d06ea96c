"""Reference SQL (DuckDB dialect) for the streaming jobs over raw lines, used by the tests.

Arrival batches are the hours of the files' modification times; ``m`` is the
highest valid event time in the batches before a batch (null for the first).
"""

from scorestream.plans.batch_sql import VALID_LINES_CTE

LINE_BATCHES_CTE = (
    VALID_LINES_CTE
    + """,
file_hours AS (
    SELECT file_name, (epoch_us(modified_at) // 1000 - 1717372800000) // 3600000 AS hb FROM log_files
),
valid_hb AS (SELECT v.*, f.hb FROM valid_lines v JOIN file_hours f USING (file_name)),
line_batches AS (SELECT DISTINCT f.hb FROM score_lines l JOIN file_hours f USING (file_name)),
hb_max AS (SELECT hb, max(ts_ms) AS mx FROM valid_hb GROUP BY hb),
hb_m AS (
    SELECT b.hb, (SELECT max(x.mx) FROM hb_max x WHERE x.hb < b.hb) AS m FROM line_batches b
)
"""
)

STREAMED_LINES_SQL = (
    "WITH" + LINE_BATCHES_CTE
    + """
SELECT l.line_id, l.file_name, l.line_no, l.value, f.hb::BIGINT AS batch_index
FROM score_lines l JOIN file_hours f USING (file_name)
"""
)


def final_team_windows_sql(size_ms: int) -> str:
    """Final team totals per window of ``size_ms`` with the earliest admitted line."""
    return (
        "WITH" + LINE_BATCHES_CTE
        + f""",
win AS (
    SELECT v.*, (floor(v.ts_ms / {size_ms}) * {size_ms})::BIGINT AS ws, hm.m
    FROM valid_hb v JOIN hb_m hm USING (hb)
),
admitted AS (SELECT * FROM win WHERE m IS NULL OR ws + {size_ms} > m),
reached AS (SELECT max(m) AS top FROM hb_m)
SELECT team_id, ws AS window_start_ms, ws + {size_ms} AS window_end_ms, sum(score)::BIGINT AS score,
       arg_min(user_id, (ts_ms, user_id)) AS user_id, min(ts_ms) AS ts_ms
FROM admitted, reached
WHERE top >= ws + {size_ms}
GROUP BY team_id, ws
"""
    )


FINAL_TEAM_20S_WINDOWS_FROM_LINES_SQL = final_team_windows_sql(20_000)
FINAL_TEAM_HOUR_WINDOWS_FROM_LINES_SQL = final_team_windows_sql(3_600_000)

RENDERED_FINAL_TEAM_20S_WINDOWS_SQL = (
    "SELECT 'User: ' || user_id || ' Team: ' || team_id || ' Score: ' || score || ' Timestamp: ' || ts_ms AS value FROM ("
    + FINAL_TEAM_20S_WINDOWS_FROM_LINES_SQL
    + ")"
)

FRESH_HOURLY_TEAM_SCORES_SQL = (
    "WITH" + LINE_BATCHES_CTE
    + """,
win AS (
    SELECT v.*, (floor(v.ts_ms / 3600000) * 3600000)::BIGINT AS ws, hm.m
    FROM valid_hb v JOIN hb_m hm USING (hb)
),
admitted AS (SELECT * FROM win WHERE m IS NULL OR ws + 3600000 + 7200000 > m),
reached AS (SELECT max(m) AS top FROM hb_m)
SELECT team_id, ws AS window_start_ms, ws + 3600000 AS window_end_ms, sum(score)::BIGINT AS score,
       CASE WHEN bool_or(m IS NOT NULL AND m >= ws + 3600000) THEN 'LATE'
            WHEN any_value(top) >= ws + 3600000 THEN 'ON_TIME'
            ELSE 'EARLY' END AS timing
FROM admitted, reached
GROUP BY team_id, ws
"""
)

ALL_TIME_USER_SCORES_SQL = (
    "WITH" + VALID_LINES_CTE
    + """
SELECT user_id, arg_min(team_id, (ts_ms, team_id)) AS team_id, sum(score)::BIGINT AS score, min(ts_ms) AS ts_ms
FROM valid_lines GROUP BY user_id
"""
)

LOG_TEXT_SQL = "SELECT file_name, value FROM score_lines"

DAILY_USER_SCORES_SQL = "WITH" + VALID_LINES_CTE + """
SELECT CAST(modified_at AS DATE) AS run_date, user_id, CAST(sum(score) AS BIGINT) AS run_score,
       CAST(sum(sum(score)) OVER (PARTITION BY user_id ORDER BY CAST(modified_at AS DATE)) AS BIGINT) AS score
FROM valid_lines JOIN log_files USING (file_name) GROUP BY run_date, user_id
"""
