"""Lossless, splittable reads of raw files of any size."""

from collections.abc import Iterable, Iterator

from pyarrow import RecordBatch, fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlex.functions import charsets
from kithlex.sources.text import BYTE_ORDER_MARK, base_name, scan_files, source_path
from kithlex.storage import files

_LATIN_1_BOM = BYTE_ORDER_MARK.encode().decode(charsets.LATIN_1)


def read_raw_tokens(
    spark: SparkSession, paths: str | list[str], skip: DataFrame | None = None
) -> DataFrame:
    """Tokenize raw bytes on every space and LF, dropping a file's last token if it is empty.

    Returns `dataset` (the file's base name), `piece` (the token, one character per byte) and
    partial counts `n` that sum to the token's count. Files whose `url` is in `skip` are excluded.
    Only one LF-delimited line has to fit in memory at a time.
    """
    lines_df = scan_files(spark, paths, "text", lineSep="\n").select(
        source_path().alias("url"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
        F.col("value").cast("binary").alias("bytes"),
    )
    sizes_df = scan_files(spark, paths, "binaryFile").select(
        source_path().alias("url"), "length"
    )
    if skip is not None:
        lines_df, sizes_df = (
            df.join(skip, "url", "left_anti") for df in (lines_df, sizes_df)
        )
    token = F.explode(F.split(charsets.to_byte_string("bytes"), " ")).alias("piece")
    tokens_df = lines_df.withColumn("dataset", base_name("url")).select(
        "dataset", token
    )
    return tokens_df.withColumn("n", F.lit(1)).union(_edges(lines_df, sizes_df))


def _edges(lines_df: DataFrame, sizes_df: DataFrame) -> DataFrame:
    """Return count corrections for the first and last token of each file.

    The line reader strips a leading byte-order mark and a trailing LF. Both are inferred from
    the difference between the file size and the bytes accounted for by its lines.
    """
    text = charsets.to_byte_string("bytes")
    file_stats_df = lines_df.groupBy("url").agg(
        F.sum(F.length("bytes") + 1).alias("n_read"),
        F.min_by(F.substring_index(text, " ", 1), "place").alias("first"),
        F.max_by(F.endswith("bytes", F.lit(b" ")), "place").alias("ends_in_space"),
    )
    return (
        sizes_df.join(file_stats_df, "url", "left")
        .withColumn("unread", F.expr("length - coalesce(n_read, 0)"))
        .withColumn("marked_first", F.concat_ws("", F.lit(_LATIN_1_BOM), "first"))
        .withColumn("dataset", base_name("url"))
        .selectExpr(
            "dataset",
            """stack(3,
                unread IN (2, 3), marked_first, 1,
                unread IN (2, 3), first, -1,
                unread IN (-1, 2) AND ends_in_space, '', -1) AS (applies, piece, n)""",
        )
        .where("applies AND piece IS NOT NULL")
        .drop("applies")
    )


def write_raw_files(df: DataFrame, folder: str) -> None:
    """Write each row's `file_bytes` to its relative `path` under a new folder.

    Spark has no binary file writer, so the folder must be on a file system that PyArrow supports.
    """
    spark = df.sparkSession
    files.require_not_exists(spark, folder)
    files.make_folder(spark, folder)
    root_uri = files.uri(spark, folder)

    def write_partition(batches: Iterable[RecordBatch]) -> Iterator[RecordBatch]:
        file_system, prefix = fs.FileSystem.from_uri(root_uri)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["file_bytes"]):
                file_system.create_dir(f"{prefix}/{path}".rpartition("/")[0])
                with file_system.open_output_stream(
                    f"{prefix}/{path}", compression=None
                ) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["path"])

    df.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()
