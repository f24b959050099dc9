"""DuckDB SQL equivalents of the recommendation queries."""

from kithlex.plans._shared_sql import (
    FRIENDSHIPS_CTE,
    build_top_ten_query,
    to_utc,
    build_network_ctes,
)

_NETWORK_CTE = f"{FRIENDSHIPS_CTE}, {build_network_ctes('friendships')}"

FRIEND_TOP_K_SQL = f"WITH {_NETWORK_CTE} SELECT * FROM top_ten"

RECOMMENDATIONS_EXPLAINED_SQL = f"""WITH {_NETWORK_CTE}
SELECT user_id, rec_rank, candidate_id, mutual_count,
       string_agg(via_id, ',' ORDER BY via_id) AS mutual_friends
FROM top_ten SEMI JOIN lookup_requests USING (user_id) JOIN paths USING (user_id, candidate_id)
GROUP BY ALL"""

RECOMMENDATIONS_COLD_START_SQL = f"""WITH {_NETWORK_CTE},
users AS (
  SELECT user_id FROM friend_links UNION SELECT friend_id FROM friend_links
  UNION SELECT user_id FROM lookup_requests
  EXCEPT SELECT user_id FROM top_ten WHERE rec_rank = 10),
fillers AS (
  SELECT u.user_id, d.user_id AS candidate_id FROM users u JOIN degrees d ON u.user_id <> d.user_id
  EXCEPT SELECT user_id, friend_id FROM arcs
  EXCEPT SELECT user_id, candidate_id FROM top_ten),
offers AS (
  SELECT user_id, candidate_id, mutual_count, 0 AS popularity FROM top_ten
  UNION ALL
  SELECT f.user_id, candidate_id, 0, n_friends
  FROM fillers f JOIN degrees d ON d.user_id = candidate_id)
{build_top_ten_query("offers", "mutual_count DESC, popularity", "mutual_count")}"""

RECOMMENDATIONS_ADAMIC_ADAR_SQL = f"""WITH {_NETWORK_CTE}
{build_top_ten_query("candidates", "round(adamic_adar, 9)", "adamic_adar AS score")}"""

RECOMMENDATIONS_JACCARD_SQL = f"""WITH {_NETWORK_CTE},
scored AS (
  SELECT c.*, mutual_count / (x.n_friends + y.n_friends - mutual_count) AS score
  FROM candidates c
  JOIN degrees x ON x.user_id = c.user_id JOIN degrees y ON y.user_id = c.candidate_id)
{build_top_ten_query("scored", "score", "mutual_count, score")}"""

RECOMMENDATIONS_NOT_DISMISSED_SQL = f"""WITH {_NETWORK_CTE},
unwanted AS (
  SELECT user_id, friend_id AS candidate_id FROM friend_events
  WHERE event_kind IN ('dismiss', 'request')),
allowed AS (SELECT * FROM candidates ANTI JOIN unwanted USING (user_id, candidate_id))
{build_top_ten_query("allowed", "mutual_count", "mutual_count")}"""

APPROX_RECOMMENDATIONS_SQL = f"""WITH {_NETWORK_CTE},
light AS (
  SELECT user_id, candidate_id, count(*) AS est_mutual
  FROM paths SEMI JOIN candidates USING (user_id, candidate_id)
  WHERE n_friends <= 200 GROUP BY ALL)
{build_top_ten_query("light", "est_mutual", "est_mutual")}"""

SECOND_DEGREE_REACH_SQL = f"""WITH {_NETWORK_CTE}
SELECT user_id, n_friends, count(candidate_id) AS n_candidates
FROM degrees LEFT JOIN candidates USING (user_id) GROUP BY ALL"""

RECOMMENDATION_EXPOSURE_SQL = f"""WITH {_NETWORK_CTE}
SELECT d.user_id, n_friends, count(shown.rec_rank) AS n_shown,
       count(*) FILTER (shown.rec_rank = 1) AS n_first, count(own.rec_rank) AS n_reciprocal
FROM degrees d
LEFT JOIN top_ten shown ON shown.candidate_id = d.user_id
LEFT JOIN top_ten own ON own.user_id = d.user_id AND own.candidate_id = shown.user_id
GROUP BY ALL"""

RECOMMENDATION_BACKTEST_SQL = f"""WITH {FRIENDSHIPS_CTE},
earlier AS (
  SELECT * FROM friendships WHERE undated OR {to_utc("since_ts")} < TIMESTAMP '2024-01-01'),
later AS (SELECT * FROM friendships ANTI JOIN earlier USING (user_a, user_b)),
{build_network_ctes("earlier")},
totals AS (
  SELECT k, count(rec_rank) AS n_offers, count(user_a) AS n_hits
  FROM range(1, 11) cutoffs(k)
  LEFT JOIN top_ten ON rec_rank <= k
  LEFT JOIN later
    ON user_a = least(user_id, candidate_id) AND user_b = greatest(user_id, candidate_id)
  GROUP BY k)
SELECT *, n_hits / nullif(n_offers, 0) AS precision_at_k,
       n_hits / nullif(2 * (SELECT count(*) FROM later), 0) AS recall_at_k
FROM totals"""
