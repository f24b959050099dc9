"""Read and write inboxes, the landing directories for file-based streaming sources.

Adjacency lines arrive as plain text, and all other tables as Parquet with their declared schema.
"""

from pyspark.sql import DataFrame, SparkSession

from kithlex.sources.tables import SCHEMAS
from kithlex.sources.text import write_lines

_TEXT_TABLE = "adjacency_lines"


def read_inbox_stream(
    spark: SparkSession, inbox_dir: str, table_name: str
) -> DataFrame:
    """Read the table's files from the inbox directory as a streaming DataFrame."""
    if table_name == _TEXT_TABLE:
        return spark.readStream.text(inbox_dir).toDF("line")
    return spark.readStream.schema(SCHEMAS[table_name]).parquet(inbox_dir)


def write_to_inbox(df: DataFrame, inbox_dir: str, table_name: str) -> None:
    """Append `df` to the inbox directory in the table's file format."""
    if table_name == _TEXT_TABLE:
        write_lines(df, inbox_dir, mode="append")
    else:
        df.write.mode("append").parquet(inbox_dir)
