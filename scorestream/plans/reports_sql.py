"""Reference SQL (DuckDB dialect) for the player and team reports, used by the tests."""

from scorestream.plans.batch_sql import VALID_LINES_CTE

VALID_FEED_CTE = """
feed AS (
    SELECT *, ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS hour_ms
    FROM score_feed WHERE team_id IS NOT NULL AND score IS NOT NULL AND ts_ms IS NOT NULL
)
"""

SPAM_FREE_TEAM_SCORES_SQL = "WITH" + VALID_FEED_CTE + """,
users AS (SELECT user_id, sum(score) AS total FROM feed GROUP BY user_id),
spam AS (SELECT user_id FROM users WHERE 2 * total * (SELECT count(*) FROM users) > 5 * (SELECT sum(total) FROM users))
SELECT team_id, hour_ms AS window_start_ms, hour_ms + 3600000 AS window_end_ms,
       CAST(coalesce(sum(score) FILTER (user_id NOT IN (FROM spam)), 0) AS BIGINT) AS score,
       CAST(coalesce(sum(score) FILTER (user_id IN (FROM spam)), 0) AS BIGINT) AS spam_score
FROM feed GROUP BY team_id, hour_ms
"""

TEAM_LEADERBOARDS_SQL = "WITH" + VALID_FEED_CTE + """
SELECT team_id, CAST(rank() OVER (PARTITION BY team_id ORDER BY sum(score) DESC) AS INTEGER) AS rank,
       user_id, CAST(sum(score) AS BIGINT) AS score
FROM feed GROUP BY team_id, user_id QUALIFY rank <= 10
"""

PLAY_SESSION_LENGTHS_SQL = "WITH" + VALID_FEED_CTE + """,
gaps AS (
    SELECT user_id, ts_ms, coalesce(ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) >= 1800000, true) AS starts FROM feed
),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts_ms RANGE UNBOUNDED PRECEDING) AS session FROM gaps),
sessions AS (SELECT max(ts_ms) AS last_ms, max(ts_ms) - min(ts_ms) AS length FROM numbered GROUP BY user_id, session)
SELECT last_ms - ((last_ms % 3600000) + 3600000) % 3600000 AS window_start_ms, window_start_ms + 3600000 AS window_end_ms,
       count(*) AS sessions, CAST(sum(length) AS DOUBLE) / count(*) AS mean_length_ms
FROM sessions GROUP BY window_start_ms
"""

RECOVERED_USER_SCORES_SQL = "WITH" + VALID_LINES_CTE + r""",
repaired AS (SELECT trim(regexp_replace(value, '[, \t\n\x0B\f\r\x{00A0}]+', ' ', 'g'), ' ') AS line FROM lines_checked WHERE NOT is_valid),
fields AS (
    SELECT TRY_CAST(tok[1] AS BIGINT) AS user_id, TRY_CAST(tok[2] AS INTEGER) AS team_id, TRY_CAST(tok[3] AS INTEGER) AS score, TRY_CAST(tok[4] AS BIGINT) AS ts_ms
    FROM (SELECT string_split(line, ' ') AS tok FROM repaired WHERE regexp_full_match(line, '[+-]?[0-9]+( [+-]?[0-9]+){3}'))
),
added AS (
    SELECT user_id, count(*) AS recovered_lines, sum(score) AS added FROM fields
    WHERE user_id IS NOT NULL AND team_id IS NOT NULL AND score IS NOT NULL AND ts_ms IS NOT NULL GROUP BY user_id
),
stored AS (SELECT user_id, sum(score) AS old_score FROM valid_lines GROUP BY user_id)
SELECT user_id, recovered_lines, CAST(old_score AS BIGINT) AS old_score, CAST(coalesce(old_score, 0) + added AS BIGINT) AS score
FROM added LEFT JOIN stored USING (user_id)
"""

TIME_ORDERED_LINES_SQL = "WITH" + VALID_LINES_CTE + """
SELECT row_number() OVER (ORDER BY ts_ms, line_id) AS position, line_id, value FROM valid_lines
"""
