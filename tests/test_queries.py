"""Test the catalog queries against their SQL and pure Python reference implementations."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from kithlex.plans.catalog import MODULES, QUERIES
from tests.brute_force import EXPECTED
from tests.support import (
    TINY_LIMITS,
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    write_tables,
)

SQL_STATEMENTS = {
    name.removesuffix("_SQL").lower(): statement
    for module in MODULES
    if importlib.util.find_spec(f"{module.__name__}_sql")
    for name, statement in vars(
        importlib.import_module(f"{module.__name__}_sql")
    ).items()
    if name.endswith("_SQL")
}

SKEW_QUERIES = [
    "adjacency_export",
    "approx_similar_users",
    "degrees_of_separation",
    "distinctive_words",
    "friend_candidates",
    "friend_circles",
    "friend_communities",
    "inverted_index",
    "network_growth",
    "recommendations_adamic_adar",
    "recommendations_cold_start",
    "recommendations_explained",
    "recommendations_jaccard",
    "recommendations_not_dismissed",
    "recommendations_refresh",
    "related_words",
    "run_outliers",
    "second_degree_reach",
    "stream_friending_sessions",
    "stream_request_acceptance",
]

EMPTY_TABLE_QUERIES = [
    "corpus_folder_counts",
    "degrees_of_separation",
    "engine_speedup_summary",
    "friend_components",
    "friend_recommendations",
    "network_growth",
    "recommendation_backtest",
    "word_count_tsv",
    "word_frequency_ranks",
]

CASES = [
    *(("sample", name) for name in SQL_STATEMENTS | EXPECTED),
    *(("hot-keys", name) for name in SKEW_QUERIES),
    *(("empty", name) for name in EMPTY_TABLE_QUERIES),
]


def _run(session: SparkSession, name: str, folder: str) -> tuple[pa.Table, str]:
    return QUERIES[name](session, folder).toArrow(), folder


@pytest.fixture(scope="module")
def results(request, spark, data_dir, tmp_path_factory):
    """Run the selected cases concurrently, because a small query leaves most cores idle."""
    skew_session = spark.newSession()
    for key, value in TINY_LIMITS.items():
        skew_session.conf.set(key, value)
    scenarios = {
        "sample": (spark, data_dir),
        "hot-keys": (skew_session, data_dir),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"))),
    }
    selected_tests = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    pool, futures = ThreadPoolExecutor(4), {}
    for scenario, name in (item.callspec.params["case"] for item in selected_tests):
        session, folder = scenarios[scenario]
        futures[scenario, name] = pool.submit(_run, session, name, folder)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "case", [case for case in CASES if case[1] in SQL_STATEMENTS], ids="-".join
)
def test_query_matches_sql(results, case):
    result, folder = results[case].result()
    assert_matches_sql(result, SQL_STATEMENTS[case[1]], folder)


@pytest.mark.parametrize(
    "case", [case for case in CASES if case[1] in EXPECTED], ids="-".join
)
def test_query_matches_brute_force(results, case):
    result, folder = results[case].result()
    assert_same_rows(collect_sorted_rows(result), EXPECTED[case[1]](folder))


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
