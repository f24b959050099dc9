"""Prepares a table of documents for training: filter, deduplicate, tokenize and pack.

Each stage takes the Spark session, the previous stage's output and the data directory.
All stages except the last preserve their input columns, regardless of name. Every stage accepts
text of any length, nulls in any column and empty input, for which it returns no rows.
"""

import json
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from kithlex.llm import documents, language_id, queries, repeats, similarity
from kithlex.llm.tasks import materialize_result
from kithlex.session import build_session
from kithlex.sources.tables import write_table
from kithlex.storage import files
from kithlex.storage.scratch import scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that match none of the corpus's labelled languages.

    Drops texts that are null, empty or have no letters. Null `lang` and duplicate rows are allowed.
    """
    return language_id.filter_by_language_score(docs, language_id.fit(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates.

    Identical rows are deduplicated. Null ids sort last, and texts without words never match.
    """
    return similarity.keep_one_of_each_group(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every remaining duplicated passage of 200 bytes or more.

    Updates `n_chars` and drops documents that become empty. Null and empty inputs pass through.
    """
    return repeats.strip_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per segment with its ids.

    A null or empty text yields only its end token. Duplicate rows are each packed once.
    """
    return queries.pack_for_training(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet.

    Each intermediate table is released as soon as the next one is written.
    """
    return _run_stages(spark, sf_dir, STAGES)


def _run_stages(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    if not stages:
        return queries.load(spark, sf_dir, "documents")
    *upstream, (_, last_stage) = stages
    return materialize_result(
        spark, lambda: last_stage(spark, _run_stages(spark, sf_dir, upstream), sf_dir)
    )[0]


def write_stages(spark: SparkSession, data_dir: str, output: str) -> list[dict]:
    """Like `run`, but persist each stage under `output` and resume after the last completed one.

    A stage is complete once `<stage>.json` records its `folder`. Returns these records, which also
    include `n_rows` and, for documents, `n_bytes`. Output from failed attempts is not cleaned up.
    """
    docs = queries.load(spark, data_dir, "documents")
    input_path = files.qualify_path(spark, data_dir)
    records = []
    for name, stage in STAGES:
        record_path = f"{output}/{name}.json"
        if not files.exists(spark, record_path):
            path = files.ManagedFolder(spark, output, name).path
            with scratch_scope(spark):
                stage_df = write_table(stage(spark, docs, data_dir), path)
            record = {
                "stage": name,
                "input": input_path,
                "folder": path.rpartition("/")[2],
            }
            files.write_record(spark, record_path, record | _sizes(stage_df))
        record = files.read_record(spark, record_path)
        if record["input"] != input_path:
            raise ValueError(
                f"{name} has already run on {record['input']}; use a new output"
            )
        docs = spark.read.parquet(f"{output}/{record['folder']}")
        records.append(record)
    return records


def _sizes(kept: DataFrame) -> dict[str, int | None]:
    n_bytes = documents.total_bytes(kept) if "text" in kept.columns else None
    return {"n_rows": kept.count(), "n_bytes": n_bytes}


def main() -> None:
    """Run the pipeline from the command line, and print each stage's record as a line of JSON."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="a new folder, or that of a run which is to be finished"
    )
    args = parser.parse_args()
    for record in write_stages(
        build_session("corpus-pipeline"), args.data_dir, args.output
    ):
        print(json.dumps(record))


if __name__ == "__main__":
    main()
