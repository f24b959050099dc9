"""DuckDB SQL equivalents of the adjacency queries."""

from kithlex.plans._shared_sql import FRIENDSHIPS_CTE, LISTS_CTE, build_network_ctes

_PAIRS_CTE = f"""{LISTS_CTE},
wedges AS (
  SELECT x.user_id AS via_id, least(x.friend_id, y.friend_id) AS user_a,
         greatest(x.friend_id, y.friend_id) AS user_b
  FROM listings x JOIN listings y ON x.line_no = y.line_no AND x.place < y.place),
shared AS (SELECT user_a, user_b, count(*) AS mutual_count FROM wedges GROUP BY ALL),
strangers AS (SELECT * FROM shared ANTI JOIN direct USING (user_a, user_b)),
offers AS (
  SELECT user_a AS user_id, user_b AS candidate_id, mutual_count FROM strangers
  UNION ALL SELECT user_b, user_a, mutual_count FROM strangers),
recommended AS (
  SELECT user_id,
         array_to_string(list(candidate_id ORDER BY mutual_count DESC, candidate_id)[:10], ',')
           AS recommendations
  FROM offers GROUP BY ALL)"""

FRIEND_RECOMMENDATIONS_SQL = f"WITH {_PAIRS_CTE} SELECT * FROM recommended"

RECOMMENDATIONS_TSV_SQL = f"""WITH {_PAIRS_CTE}
SELECT row_number() OVER (ORDER BY user_id) AS line_no,
       concat(user_id, chr(9), recommendations) AS line
FROM recommended"""

RECOMMENDATIONS_LOOKUP_SQL = f"""WITH {_PAIRS_CTE}
SELECT * FROM recommended SEMI JOIN lookup_requests USING (user_id)"""

ADJACENCY_PARSE_SQL = f"""WITH {LISTS_CTE}
SELECT line_no, user_id, len(friends) AS n_friends,
       coalesce(array_to_string(friends, ','), '') AS friends
FROM lists"""

ADJACENCY_REJECTS_SQL = f"""WITH {LISTS_CTE}
SELECT line_no, line, reason FROM checked WHERE reason IS NOT NULL"""

ADJACENCY_AUDIT_SQL = f"""WITH {LISTS_CTE},
users AS (SELECT user_id FROM lists UNION SELECT friend_id FROM listings),
one_sided AS (
  SELECT user_id, friend_id FROM listings EXCEPT SELECT friend_id, user_id FROM listings),
figures AS (
  SELECT user_id,
         (SELECT count(*) FROM lists l WHERE l.user_id = u.user_id) AS n_lines,
         (SELECT count(*) - count(DISTINCT friend_id) FROM listings l
          WHERE l.user_id = u.user_id) AS n_repeats,
         user_id IN (SELECT user_a FROM direct WHERE user_a = user_b) AS lists_self,
         (SELECT count(*) FROM one_sided o WHERE o.user_id = u.user_id) AS n_one_sided
  FROM users u)
SELECT * FROM figures WHERE n_lines <> 1 OR n_repeats > 0 OR lists_self OR n_one_sided > 0"""

ADJACENCY_EXPORT_SQL = f"""WITH {FRIENDSHIPS_CTE}, {build_network_ctes("friendships")},
users AS (SELECT user_id FROM friend_links UNION SELECT friend_id FROM friend_links)
SELECT user_id, concat(user_id, chr(9), string_agg(friend_id, ',' ORDER BY friend_id)) AS line
FROM users LEFT JOIN arcs USING (user_id) WHERE user_id IS NOT NULL GROUP BY user_id"""

DIRECT_EDGES_SQL = f"WITH {LISTS_CTE} SELECT * FROM direct"

FRIEND_WEDGES_SQL = f"WITH {_PAIRS_CTE} SELECT * FROM wedges"

PAIR_EVIDENCE_SQL = f"""WITH {_PAIRS_CTE}
SELECT user_a, user_b, coalesce(mutual_count, 0) AS mutual_count,
       n_listings IS NOT NULL AS is_direct
FROM shared FULL JOIN direct USING (user_a, user_b)"""

MUTUAL_FRIEND_COUNTS_SQL = f"WITH {_PAIRS_CTE} SELECT * FROM strangers"

FRIEND_CANDIDATES_SQL = f"""WITH {_PAIRS_CTE}
SELECT * FROM offers SEMI JOIN lookup_requests USING (user_id)"""

FRIENDSHIP_SNAPSHOT_DIFF_SQL = f"""WITH {LISTS_CTE}, {FRIENDSHIPS_CTE}
SELECT user_a, user_b, 'added' AS change_kind
FROM friendships ANTI JOIN direct USING (user_a, user_b)
UNION ALL
SELECT user_a, user_b, 'dropped'
FROM direct ANTI JOIN friendships USING (user_a, user_b) WHERE user_a < user_b"""
