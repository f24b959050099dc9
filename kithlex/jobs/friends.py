"""Jobs that read or write adjacency text files."""

from pyspark.sql import DataFrame, SparkSession

from kithlex.operators.friends import DEFAULT_TOP_K, adjacency
from kithlex.operators.friends.links import get_all_user_ids
from kithlex.operators.friends.network import Network
from kithlex.operators.friends.results import Users, format_recommendations
from kithlex.operators.partners import Lists
from kithlex.sources.adjacency import (
    InvalidLineError,
    parse_lines,
    get_rejected_lines,
    write_id_lists,
)
from kithlex.sources.tables import write_table
from kithlex.sources.text import read_mixed_lines
from kithlex.storage import files
from kithlex.storage.scratch import materialize, materialize_with_metrics, scratch_scope

# Readers of the output directory ignore names that start with an underscore.
QUARANTINE_FOLDER = "_quarantine/lines"


def recommend_friends(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    k: int = DEFAULT_TOP_K,
    users: Users | None = None,
    strict: bool = False,
) -> None:
    """Write each user's top `k` non-friends by mutual friend count, overwriting existing output.

    Input and output are `id<TAB>id,id,...` lines; output is sorted by numeric user id. Invalid
    lines are written with their source file and reason to a Parquet table in `QUARANTINE_FOLDER`
    under the output. With `strict`, an invalid line raises `InvalidLineError` before any write.
    """
    if files.is_within(spark, input_path, output_path):
        raise ValueError(
            f"writing to {output_path} would replace the input {input_path}"
        )
    with scratch_scope(spark):
        parsed, size_metrics = materialize_with_metrics(
            parse_lines(read_mixed_lines(spark, input_path)).selectExpr(
                "user_id",
                "nvl2(reason, array(), friends) AS friends",
                "nvl2(reason, struct(line, reason, file), NULL) AS rejected",
            ),
            **Lists.sizes("friends"),
        )
        rejected = parsed.where("rejected IS NOT NULL").select("rejected.*")
        if strict and (first_rejected := rejected.first()):
            raise InvalidLineError(*first_rejected)
        # Materialize first: sorting scans twice, and a failure must leave existing output intact.
        recommendations = materialize(
            format_recommendations(adjacency.recommend(parsed, k, users, size_metrics))
        )
        write_id_lists(
            recommendations, "recommendations", output_path, mode="overwrite"
        )
        write_table(rejected, f"{output_path}/{QUARANTINE_FOLDER}")


def quarantine_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write the invalid adjacency lines, each with its `reason`, and return the written table."""
    return write_table(get_rejected_lines(lines), path)


def export_adjacency(links: DataFrame, output_path: str) -> None:
    """Write an edge table as clean, symmetric adjacency text, one line for each known user."""
    with scratch_scope(links.sparkSession):
        friends = Network.from_links(links).friends_as_text()
        adjacency_lists = (
            get_all_user_ids(links).join(friends, "user_id", "left").fillna("")
        )
        write_id_lists(adjacency_lists, "friends", output_path)
