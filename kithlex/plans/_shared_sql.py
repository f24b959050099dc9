"""Common table expressions and fragments shared by the reference SQL queries."""

# `checked` has every line with its validation failure `reason`, if any; `lists` has valid lines.
LISTS_CTE = """
fields AS (
  SELECT line_no, line, split_part(line, chr(9), 1) AS owner, split_part(line, chr(9), 2) AS listed
  FROM adjacency_lines),
parsed AS (
  SELECT line_no, line,
         [CASE WHEN regexp_full_match(piece, ' *[+-]?[0-9]+ *') THEN TRY_CAST(piece AS BIGINT) END
          FOR piece IN [owner] || CASE WHEN listed = '' THEN [] ELSE string_split(listed, ',') END]
           AS ids
  FROM fields),
checked AS (
  SELECT *, CASE WHEN line IS NULL THEN 'null_line'
                 WHEN line = '' THEN 'blank'
                 WHEN NOT contains(line, chr(9)) THEN 'no_tab'
                 WHEN ids[1] IS NULL THEN 'bad_user_id'
                 WHEN list_count(ids) < len(ids) THEN 'bad_friend_id' END AS reason
  FROM parsed),
lists AS (SELECT line_no, ids[1] AS user_id, ids[2:] AS friends FROM checked WHERE reason IS NULL),
listings AS (
  SELECT line_no, user_id, unnest(friends) AS friend_id, generate_subscripts(friends, 1) AS place
  FROM lists),
direct AS (
  SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
         count(*) AS n_listings
  FROM listings GROUP BY ALL)"""

FRIENDSHIPS_CTE = """
friendships AS (
  SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
         min(since_ts) AS since_ts, bool_or(since_ts IS NULL) AS undated
  FROM friend_links WHERE user_id <> friend_id GROUP BY ALL)"""

# `merged` has the friendships that are active after all events are applied.
MERGED_FRIENDSHIPS_CTE = f"""{FRIENDSHIPS_CTE},
deciding AS (
  SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
         event_kind, event_ts
  FROM friend_events
  WHERE event_kind IN ('add', 'remove') AND user_id <> friend_id AND event_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_a, user_b
                             ORDER BY event_ts DESC, event_id DESC) = 1),
merged AS (
  SELECT user_a, user_b, coalesce(event_ts, since_ts) AS changed_ts
  FROM friendships FULL JOIN deciding USING (user_a, user_b)
  WHERE coalesce(event_kind, 'add') = 'add')"""

SPACE_WORDS_EXPR = "string_split(line, ' ')"
ASCII_WORDS_EXPR = r"regexp_extract_all(line, '[^ \t\n\r\f]+')"
UNICODE_WORDS_EXPR = (
    r"regexp_extract_all(line, '[^\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')"
)

RUNS_CTE = """
runs AS (
  SELECT DISTINCT *, coalesce(error_text, '') <> '' AS failed FROM run_timings
  WHERE dataset IS NOT NULL AND engine IS NOT NULL AND isfinite(elapsed_s))"""


def build_network_ctes(edges_table: str) -> str:
    """Build the `arcs`, `degrees`, `candidates` and `top_ten` CTEs for a friendship table."""
    return f"""
arcs AS (
  SELECT user_a AS user_id, user_b AS friend_id FROM {edges_table}
  UNION ALL SELECT user_b, user_a FROM {edges_table}),
degrees AS (SELECT user_id, count(*) AS n_friends FROM arcs GROUP BY ALL),
paths AS (
  SELECT x.friend_id AS user_id, y.friend_id AS candidate_id, user_id AS via_id, n_friends
  FROM arcs x JOIN arcs y USING (user_id) JOIN degrees USING (user_id)
  WHERE x.friend_id <> y.friend_id),
candidates AS (
  SELECT p.user_id, candidate_id, count(*) AS mutual_count, sum(1 / ln(n_friends)) AS adamic_adar
  FROM paths p ANTI JOIN arcs a ON a.user_id = p.user_id AND a.friend_id = p.candidate_id
  GROUP BY ALL),
top_ten AS ({build_top_ten_query("candidates", "mutual_count", "mutual_count")})"""


def build_top_ten_query(candidates_table: str, order: str, columns: str) -> str:
    """Build a query for each user's top ten candidates by `order` descending, then by ID."""
    return f"""
  SELECT user_id,
         row_number() OVER (PARTITION BY user_id ORDER BY {order} DESC, candidate_id) AS rec_rank,
         candidate_id, {columns}
  FROM {candidates_table} QUALIFY rec_rank <= 10"""


def build_recommendations_query(edges_table: str) -> str:
    """Build a query for `user_id` and comma-separated `recommendations` from a friendship table."""
    return f"""WITH {build_network_ctes(edges_table)}
SELECT user_id, string_agg(candidate_id, ',' ORDER BY rec_rank) AS recommendations
FROM top_ten GROUP BY ALL"""


def to_utc(timestamp: str) -> str:
    """Return SQL converting a timestamp to UTC wall-clock time, regardless of session time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"
