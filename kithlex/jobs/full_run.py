"""Resumable pipeline of the three word counts, the engine comparison and the recommender.

Under the output root, each job writes to `<job>/attempt-<n>` and is then marked complete
in `progress/`. Later attempts skip completed jobs and rerun incomplete ones in a new directory,
so partial output from an interrupted attempt is never read and needs no cleanup.
"""

from collections.abc import Callable, Iterable
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from kithlex.jobs.friends import recommend_friends
from kithlex.jobs.words import count_words, write_word_report, write_word_tsv
from kithlex.operators.runs import compare_engines
from kithlex.operators.skew import union_all
from kithlex.sources.tables import read_table
from kithlex.storage import files


@dataclass(frozen=True)
class InputPaths:
    """Paths of the text files, the raw downloads, the Parquet run log and the adjacency text."""

    texts: str
    downloads: str
    run_log: str
    adjacency: str


@dataclass(frozen=True)
class _Job:
    input_name: str
    write: Callable[[SparkSession, str, str], None]
    output_format: str


def _write_word_table(spark: SparkSession, input_path: str, output_path: str) -> None:
    count_words(spark, input_path).write.parquet(output_path)


def _write_comparison(spark: SparkSession, input_path: str, output_path: str) -> None:
    compare_engines(read_table(spark, input_path, "run_timings")).write.parquet(
        output_path
    )


JOBS = {
    "word_count_tsv": _Job("texts", write_word_tsv, "text"),
    "word_count_report": _Job("downloads", write_word_report, "text"),
    "word_count_space": _Job("texts", _write_word_table, "parquet"),
    "engine_comparison": _Job("run_log", _write_comparison, "parquet"),
    "friend_recommendations": _Job("adjacency", recommend_friends, "text"),
}


def run_all(
    spark: SparkSession,
    inputs: InputPaths,
    output_root: str,
    stop_after: str | None = None,
) -> None:
    """Run the incomplete `JOBS` in order, stopping after the `stop_after` job if given."""
    if stop_after is not None and stop_after not in JOBS:
        raise ValueError(f"unknown job {stop_after!r}; choose from {', '.join(JOBS)}")
    _require_paths_exist(spark, "inputs", astuple(inputs))
    attempt = _begin_attempt(spark, f"{output_root}/progress/attempts")
    for name, job in JOBS.items():
        input_path = getattr(inputs, job.input_name)
        progress_path = _progress_path(output_root, name)
        if not files.exists(spark, progress_path):
            job.write(spark, input_path, _folder(output_root, name, attempt))
            files.write_record(
                spark, progress_path, {"attempt": attempt, "input": input_path}
            )
        elif (
            previous_input := files.read_record(spark, progress_path)["input"]
        ) != input_path:
            raise ValueError(
                f"{name} has already run on {previous_input}; use a new output root"
            )
        if name == stop_after:
            return
    _require_paths_exist(
        spark, "outputs", [result_path(spark, output_root, name) for name in JOBS]
    )


def result_path(spark: SparkSession, output_root: str, job_name: str) -> str:
    """Return the output directory of a completed job."""
    return _folder(output_root, job_name, _read_attempt(spark, output_root, job_name))


def summary(spark: SparkSession, output_root: str) -> DataFrame:
    """Return each `job` of a completed run with `n_rows`, read from its output, and `attempt`."""
    counts = []
    for name, job in JOBS.items():
        attempt = _read_attempt(spark, output_root, name)
        df = spark.read.load(
            _folder(output_root, name, attempt), job.output_format, lineSep="\n"
        )
        counts.append(df.selectExpr(f"'{name}'", "count(*)", f"{attempt}L"))
    return union_all(count.toDF("job", "n_rows", "attempt") for count in counts)


def _folder(output_root: str, job_name: str, attempt: int) -> str:
    return f"{output_root}/{job_name}/attempt-{attempt}"


def _begin_attempt(spark: SparkSession, attempts_dir: str) -> int:
    attempt = files.read_latest_record(spark, attempts_dir).get("attempt", 0) + 1
    files.write_record(
        spark, f"{attempts_dir}/{attempt:06d}.json", {"attempt": attempt}
    )
    return attempt


def _progress_path(output_root: str, job_name: str) -> str:
    return f"{output_root}/progress/{job_name}.json"


def _read_attempt(spark: SparkSession, output_root: str, job_name: str) -> int:
    return files.read_record(spark, _progress_path(output_root, job_name))["attempt"]


def _require_paths_exist(spark: SparkSession, kind: str, paths: Iterable[str]) -> None:
    if missing := [path for path in paths if not files.exists(spark, path)]:
        raise FileNotFoundError(f"missing {kind}: {', '.join(missing)}")
