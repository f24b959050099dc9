"""DuckDB SQL queries for the final state of the friendship merges."""

from kithlex.plans._shared_sql import (
    MERGED_FRIENDSHIPS_CTE,
    to_utc,
    build_recommendations_query,
)

FRIENDSHIP_MERGE_SQL = f"""WITH {MERGED_FRIENDSHIPS_CTE}
SELECT user_a, user_b, {to_utc("changed_ts")} AS changed_ts FROM merged"""

RECOMMENDATIONS_REFRESH_SQL = f"""WITH {MERGED_FRIENDSHIPS_CTE}
SELECT user_id, stale.recommendations AS old_list, fresh.recommendations AS new_list
FROM ({build_recommendations_query("friendships")}) stale
FULL JOIN ({build_recommendations_query("merged")}) fresh USING (user_id)
WHERE old_list IS DISTINCT FROM new_list"""
