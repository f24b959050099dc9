"""DuckDB SQL equivalents of the network queries that can be expressed exactly."""

from kithlex.plans._shared_sql import FRIENDSHIPS_CTE, build_network_ctes

_NETWORK_CTE = f"{FRIENDSHIPS_CTE}, {build_network_ctes('friendships')}"

# Closed wedges: pairs of `via_id`'s friends that share an edge, listed in both directions.
_CLOSED_WEDGES_CTE = """
closed AS (
  SELECT via_id, p.user_id AS one, candidate_id AS other
  FROM paths p SEMI JOIN arcs a ON a.user_id = p.user_id AND a.friend_id = p.candidate_id)"""

_LABEL_PROPAGATION_CTE = ",".join(f"""
labels_{iteration} AS (
  SELECT user_id, arg_min(label, (-n, label)) AS label
  FROM (SELECT v.user_id, label, count(*) AS n
        FROM voters v JOIN labels_{iteration - 1} l ON l.user_id = v.friend_id GROUP BY ALL)
  GROUP BY user_id)""" for iteration in range(1, 11))

DEGREE_DISTRIBUTION_SQL = f"""WITH {_NETWORK_CTE},
histogram AS (
  SELECT n_friends, count(*) AS n_users, count(*) * n_friends * (n_friends - 1) // 2 AS n_pairs
  FROM degrees GROUP BY n_friends)
SELECT *, sum(n_pairs) OVER (ORDER BY n_friends DESC) / nullif(sum(n_pairs) OVER (), 0)
            AS pair_share_from_here
FROM histogram"""

DEGREES_OF_SEPARATION_SQL = f"""WITH RECURSIVE {_NETWORK_CTE},
reached(user_id, hops, via_id) USING KEY (user_id) AS (
  (SELECT user_id, 0::BIGINT, NULL::BIGINT FROM degrees ORDER BY n_friends DESC, user_id LIMIT 1)
  UNION ALL
  (SELECT friend_id, min(hops) + 1, min(user_id) FROM reached JOIN arcs USING (user_id)
   WHERE friend_id NOT IN (SELECT user_id FROM recurring.reached) GROUP BY friend_id))
SELECT user_id, hops, via_id FROM degrees LEFT JOIN reached USING (user_id)"""

FRIEND_COMPONENTS_SQL = f"""WITH RECURSIVE {_NETWORK_CTE},
smallest(user_id, component_id) USING KEY (user_id) AS (
  SELECT user_id, user_id FROM degrees
  UNION ALL
  SELECT friend_id, min(s.component_id)
  FROM smallest s JOIN arcs a ON a.user_id = s.user_id
  JOIN recurring.smallest known ON known.user_id = friend_id
  WHERE s.component_id < known.component_id GROUP BY friend_id)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM smallest"""

FRIEND_CLUSTERING_SQL = f"""WITH {_NETWORK_CTE}, {_CLOSED_WEDGES_CTE}
SELECT user_id, n_friends, count(one) // 2 AS n_triangles,
       count(one) / nullif(n_friends * (n_friends - 1), 0) AS clustering
FROM degrees LEFT JOIN closed ON via_id = user_id GROUP BY user_id, n_friends"""

FRIEND_CIRCLES_SQL = f"""WITH RECURSIVE {_NETWORK_CTE}, {_CLOSED_WEDGES_CTE},
smallest(user_id, friend_id, circle_id) USING KEY (user_id, friend_id) AS (
  SELECT user_id, friend_id, friend_id FROM arcs
  UNION ALL
  SELECT via_id, other, min(s.circle_id)
  FROM smallest s JOIN closed ON via_id = s.user_id AND one = s.friend_id
  JOIN recurring.smallest known ON known.user_id = via_id AND known.friend_id = other
  WHERE s.circle_id < known.circle_id GROUP BY via_id, other)
SELECT user_id, circle_id, count(*) AS circle_size FROM smallest GROUP BY ALL"""

FRIEND_COMMUNITIES_SQL = f"""WITH {_NETWORK_CTE},
voters AS (SELECT * FROM arcs UNION ALL SELECT user_id, user_id FROM degrees),
labels_0 AS (SELECT user_id, user_id AS label FROM degrees), {_LABEL_PROPAGATION_CTE}
SELECT user_id, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size
FROM labels_10"""

APPROX_SIMILAR_USERS_SQL = f"""WITH {_NETWORK_CTE}
SELECT p.user_id AS user_a, candidate_id AS user_b,
       count(*) / (x.n_friends + y.n_friends - count(*)) AS similarity
FROM paths p JOIN degrees x ON x.user_id = p.user_id JOIN degrees y ON y.user_id = candidate_id
WHERE p.user_id < candidate_id AND x.n_friends >= 5 AND y.n_friends >= 5
GROUP BY user_a, user_b, x.n_friends, y.n_friends HAVING similarity >= 0.5"""
