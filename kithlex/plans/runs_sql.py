"""DuckDB SQL equivalents of the exact run log queries."""

from kithlex.plans._shared_sql import RUNS_CTE

_MEANS_CTE = f"""{RUNS_CTE},
means AS (
  SELECT dataset, engine, count(*) AS n_runs, avg(elapsed_s) AS mean_s FROM runs GROUP BY ALL)"""

RUN_TIME_MEANS_SQL = f"WITH {_MEANS_CTE} SELECT * FROM means"

ENGINE_COMPARISON_SQL = f"""WITH {_MEANS_CTE}
SELECT dataset, max(mean_s) FILTER (engine = 'hadoop') AS hadoop_s,
       max(mean_s) FILTER (engine = 'linux') AS linux_s,
       max(mean_s) FILTER (engine = 'spark') AS spark_s,
       hadoop_s / nullif(linux_s, 0) AS hadoop_over_linux,
       spark_s / nullif(hadoop_s, 0) AS spark_over_hadoop
FROM means WHERE engine IN ('hadoop', 'linux', 'spark') GROUP BY dataset"""

ENGINE_SPEEDUP_SUMMARY_SQL = f"""WITH {_MEANS_CTE},
ratios AS (
  SELECT e.engine, b.engine AS baseline, e.mean_s AS engine_s, b.mean_s AS baseline_s,
         e.mean_s / b.mean_s AS ratio
  FROM means e JOIN means b USING (dataset) WHERE e.mean_s > 0 AND b.mean_s > 0)
SELECT engine, baseline, count(ratio) AS n_datasets, count(*) FILTER (ratio > 1) AS n_slower,
       sum(engine_s) / sum(baseline_s) AS overall_ratio, exp(avg(ln(ratio))) AS geo_mean_ratio,
       min(ratio) AS min_ratio, max(ratio) AS max_ratio
FROM (VALUES ('hadoop', 'linux'), ('spark', 'hadoop')) compared(engine, baseline)
LEFT JOIN ratios USING (engine, baseline) GROUP BY ALL"""

ENGINE_BREAK_EVEN_SQL = f"""WITH {RUNS_CTE},
sizes AS (
  SELECT dataset, sum(strlen(line)) / 1e6 AS mb FROM book_lines
  WHERE line IS NOT NULL GROUP BY dataset),
fits AS (
  SELECT engine, count(*) AS n_runs,
         CASE WHEN min(mb) < max(mb) THEN regr_intercept(elapsed_s, mb) END AS startup_s,
         CASE WHEN min(mb) < max(mb) THEN regr_slope(elapsed_s, mb) END AS s_per_mb
  FROM runs JOIN sizes USING (dataset)
  WHERE NOT failed AND engine IN ('hadoop', 'linux', 'spark') GROUP BY engine),
crossings AS (
  SELECT f.*, (f.startup_s - h.startup_s) / nullif(h.s_per_mb - f.s_per_mb, 0) AS mb
  FROM fits f LEFT JOIN fits h ON h.engine = 'hadoop')
SELECT engine, n_runs, startup_s, s_per_mb, CASE WHEN mb > 0 THEN mb END AS break_even_mb
FROM crossings"""

RUN_TIME_SPREAD_SQL = f"""WITH {RUNS_CTE}
SELECT dataset, engine, count(*) AS n_runs, min(elapsed_s) AS min_s, median(elapsed_s) AS median_s,
       max(elapsed_s) AS max_s, stddev_samp(elapsed_s) AS stddev_s,
       CASE WHEN avg(elapsed_s) > 0 THEN stddev_s / avg(elapsed_s) END AS relative_spread
FROM runs GROUP BY dataset, engine"""

RUN_FAILURE_IMPACT_SQL = f"""WITH {RUNS_CTE}
SELECT dataset, engine, count(*) AS n_runs, count(*) FILTER (failed) AS n_failed,
       avg(elapsed_s) AS mean_all_s, avg(elapsed_s) FILTER (NOT failed) AS mean_ok_s
FROM runs GROUP BY ALL"""

RUN_OUTLIERS_SQL = f"""WITH {RUNS_CTE}
SELECT run_id, dataset, engine, elapsed_s, median(elapsed_s) OVER alike AS median_s
FROM runs WINDOW alike AS (PARTITION BY dataset, engine)
QUALIFY count(*) OVER alike >= 3 AND median_s > 0 AND elapsed_s > 3 * median_s"""
