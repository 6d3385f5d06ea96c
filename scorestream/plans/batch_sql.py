"""Reference SQL (DuckDB dialect) for the batch jobs, used by the tests.

Each constant states what one job returns, over views named like the stored
tables.  The line grammar is spelled with RE2 full matching and ``TRY_CAST``.
"""

# Valid lines with their four typed fields.
VALID_LINES_CTE = r"""
lines_split AS (
    SELECT line_id, file_name, line_no, value,
           regexp_full_match(value, '[+-]?[0-9]+([ \t\n\x0B\f\r][+-]?[0-9]+){3}[ \t\n\x0B\f\r]*') AS shape_ok,
           regexp_split_to_array(value, '[ \t\n\x0B\f\r]') AS tok
    FROM score_lines
),
lines_typed AS (
    SELECT line_id, file_name, line_no, value,
           TRY_CAST(tok[1] AS BIGINT) AS user_id,
           TRY_CAST(tok[2] AS INTEGER) AS team_id,
           TRY_CAST(tok[3] AS INTEGER) AS score,
           TRY_CAST(tok[4] AS BIGINT) AS ts_ms,
           coalesce(shape_ok, false) AS shape_ok
    FROM lines_split
),
lines_checked AS (
    SELECT *, shape_ok AND user_id IS NOT NULL AND team_id IS NOT NULL
              AND score IS NOT NULL AND ts_ms IS NOT NULL AS is_valid
    FROM lines_typed
),
valid_lines AS (SELECT * FROM lines_checked WHERE is_valid)
"""

PARSED_EVENTS_SQL = (
    "WITH" + VALID_LINES_CTE + "SELECT line_id, user_id, team_id, score, ts_ms FROM valid_lines"
)

INVALID_LINES_SQL = (
    "WITH" + VALID_LINES_CTE
    + "SELECT line_id, file_name, line_no, value FROM lines_checked WHERE NOT is_valid"
)

RENDERED_EVENTS_SQL = (
    "WITH" + VALID_LINES_CTE
    + "SELECT line_id, 'User: ' || user_id || ' Team: ' || team_id || ' Score: ' || score"
    " || ' Timestamp: ' || ts_ms AS value FROM valid_lines"
)

INVALID_LINES_PER_FILE_SQL = (
    "WITH" + VALID_LINES_CTE
    + """
SELECT f.file_name, f.host,
       coalesce(count(l.line_id), 0)::BIGINT AS lines,
       coalesce(count(l.line_id) FILTER (WHERE NOT l.is_valid), 0)::BIGINT AS invalid_lines,
       min(l.line_no) FILTER (WHERE NOT l.is_valid)::INTEGER AS first_invalid_line_no
FROM log_files f LEFT JOIN lines_checked l ON l.file_name = f.file_name
GROUP BY f.file_name, f.host
"""
)

USER_TOTALS_FROM_LINES_SQL = (
    "WITH" + VALID_LINES_CTE
    + """
SELECT user_id,
       arg_min(team_id, (ts_ms, team_id)) AS team_id,
       sum(score)::BIGINT AS score,
       min(ts_ms) AS ts_ms
FROM valid_lines GROUP BY user_id
"""
)

RENDERED_USER_TOTALS_SQL = (
    "WITH" + VALID_LINES_CTE
    + """,
t AS (
    SELECT user_id, arg_min(team_id, (ts_ms, team_id)) AS team_id,
           sum(score)::BIGINT AS score, min(ts_ms) AS ts_ms
    FROM valid_lines GROUP BY user_id
)
SELECT 'User: ' || user_id || ' Team: ' || team_id || ' Score: ' || score
       || ' Timestamp: ' || ts_ms AS value FROM t
"""
)

TEAM_TOTALS_PER_20S_WINDOW_FROM_LINES_SQL = (
    "WITH" + VALID_LINES_CTE
    + """
SELECT team_id,
       (floor(ts_ms / 20000) * 20000)::BIGINT AS window_start_ms,
       (floor(ts_ms / 20000) * 20000 + 20000)::BIGINT AS window_end_ms,
       sum(score)::BIGINT AS score,
       arg_min(user_id, (ts_ms, user_id)) AS user_id,
       min(ts_ms) AS ts_ms
FROM valid_lines GROUP BY ALL
"""
)

VALID_FEED_CTE = """
valid_feed AS (
    SELECT * FROM score_feed
    WHERE team_id IS NOT NULL AND score IS NOT NULL AND ts_ms IS NOT NULL
)
"""

TEAM_TOTALS_FROM_FEED_SQL = (
    "WITH" + VALID_FEED_CTE + "SELECT team_id, sum(score)::BIGINT AS score FROM valid_feed GROUP BY team_id"
)

USER_TOTALS_FROM_FEED_SQL = (
    "WITH" + VALID_FEED_CTE
    + """
SELECT user_id, arg_min(team_id, (ts_ms, team_id)) AS team_id,
       sum(score)::BIGINT AS score, min(ts_ms) AS ts_ms
FROM valid_feed GROUP BY user_id
"""
)

TEAM_TOTALS_PER_HOUR_FROM_FEED_SQL = (
    "WITH" + VALID_FEED_CTE
    + """
SELECT team_id,
       (floor(ts_ms / 3600000) * 3600000)::BIGINT AS window_start_ms,
       (floor(ts_ms / 3600000) * 3600000 + 3600000)::BIGINT AS window_end_ms,
       sum(score)::BIGINT AS score
FROM valid_feed GROUP BY ALL
"""
)

USER_TOTALS_PER_HOUR_FROM_FEED_SQL = (
    "WITH" + VALID_FEED_CTE
    + """
SELECT user_id,
       (floor(ts_ms / 3600000) * 3600000)::BIGINT AS window_start_ms,
       (floor(ts_ms / 3600000) * 3600000 + 3600000)::BIGINT AS window_end_ms,
       sum(score)::BIGINT AS score,
       count(*)::BIGINT AS rows
FROM valid_feed GROUP BY ALL
"""
)

SCANNED_LINES_SQL = "SELECT line_id, file_name, line_no, value FROM score_lines"
