"""DuckDB SQL batch queries for the final state of the streaming jobs."""

from kithlex.plans import adjacency_sql
from kithlex.plans._shared_sql import (
    ASCII_WORDS_EXPR,
    FRIENDSHIPS_CTE,
    MERGED_FRIENDSHIPS_CTE,
    RUNS_CTE,
    SPACE_WORDS_EXPR,
    to_utc,
    build_recommendations_query,
)

STREAM_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n, {to_utc("min(loaded_ts)")} AS first_seen_ts
FROM (SELECT loaded_ts, unnest({SPACE_WORDS_EXPR}) AS word FROM book_lines) GROUP BY word"""

STREAM_DAILY_TOP_WORDS_SQL = f"""
SELECT load_date,
       row_number() OVER (PARTITION BY load_date ORDER BY count(*) DESC, word) AS word_rank,
       word, count(*) AS n
FROM (SELECT {to_utc("loaded_ts")}::DATE AS load_date, unnest({ASCII_WORDS_EXPR}) AS word
      FROM book_lines WHERE loaded_ts IS NOT NULL)
GROUP BY load_date, word QUALIFY word_rank <= 20"""

STREAM_DAILY_RUN_TIMES_SQL = f"""WITH {RUNS_CTE}
SELECT {to_utc("started_ts")}::DATE AS run_date, engine, count(*) AS n_runs,
       count(*) FILTER (failed) AS n_failed, avg(elapsed_s) AS mean_s, max(elapsed_s) AS max_s
FROM runs WHERE started_ts IS NOT NULL GROUP BY ALL"""

STREAM_FRIEND_RECOMMENDATIONS_SQL = adjacency_sql.FRIEND_RECOMMENDATIONS_SQL

STREAM_LOOKUP_ANSWERS_SQL = f"""WITH {FRIENDSHIPS_CTE}
SELECT DISTINCT request_id, user_id, {to_utc("asked_ts")} AS asked_ts,
       coalesce(recommendations, '') AS recommendations
FROM lookup_requests LEFT JOIN ({build_recommendations_query("friendships")}) USING (user_id)"""

STREAM_FRIEND_COUNTS_SQL = f"""WITH {MERGED_FRIENDSHIPS_CTE},
users AS (SELECT DISTINCT unnest([user_a, user_b]) AS user_id FROM deciding),
earlier AS (SELECT unnest([user_a, user_b]) AS id FROM friendships),
later AS (SELECT unnest([user_a, user_b]) AS id FROM merged)
SELECT user_id, (SELECT count(*) FROM earlier WHERE id = user_id) AS n_before,
       (SELECT count(*) FROM later WHERE id = user_id) AS n_after
FROM users"""

STREAM_REQUEST_ACCEPTANCE_SQL = f"""
WITH usable AS (SELECT * FROM friend_events WHERE user_id <> friend_id AND event_ts IS NOT NULL)
SELECT r.event_id, r.user_id, r.friend_id, {to_utc("min(a.event_ts)")} AS accepted_ts
FROM usable r
LEFT JOIN (SELECT * FROM usable WHERE event_kind = 'add') a
  ON a.user_id = r.friend_id AND a.friend_id = r.user_id
 AND a.event_ts BETWEEN r.event_ts AND r.event_ts + INTERVAL 24 HOUR
WHERE r.event_kind = 'request' GROUP BY ALL"""

STREAM_FRIENDING_SESSIONS_SQL = f"""
WITH timely AS (
  SELECT DISTINCT * FROM friend_events
  WHERE user_id IS NOT NULL AND arrived_ts <= event_ts + INTERVAL 1 HOUR),
marked AS (
  SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts)
                       + INTERVAL 30 MINUTE AS opens
  FROM timely),
numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_ts) AS session_no
  FROM marked)
SELECT user_id, {to_utc("min(event_ts)")} AS start_ts, {to_utc("max(event_ts)")} AS last_ts,
       count(*) AS n_events, count(*) FILTER (event_kind = 'request') AS n_requests,
       count(*) FILTER (event_kind = 'dismiss') AS n_dismissals
FROM numbered GROUP BY user_id, session_no"""
