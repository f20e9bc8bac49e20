"""Line-based text file readers. Files are read in place, and large files are split into blocks read in parallel.

A location is a single file, a glob or a directory tree. Lines end with LF, CR or CRLF, and a leading byte
order mark (BOM) is stripped from each file.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    xxhash64,
)

from stayscope.sources.storage import (
    first_row_per_partition,
    is_broadcastable,
    list_input_files,
    materialize,
    session_settings,
    pin_file_splits,
)

# Each block's offset row holds only three numbers. At 128 MB per block, this limit covers 256 TB.
MAX_BROADCAST_BLOCKS = 2_000_000

_TERABYTE = str(1 << 40)
_TASK_PER_BLOCK_SETTINGS = {
    "spark.sql.files.openCostInBytes": _TERABYTE,
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}
_TASK_PER_FILE_SETTINGS = _TASK_PER_BLOCK_SETTINGS | {
    "spark.sql.files.maxPartitionBytes": _TERABYTE
}
# The lower 33 bits of `monotonically_increasing_id` hold the row index within a partition.
_MAX_ROWS_PER_PARTITION = 1 << 33


def _file_id() -> Column:
    """Hash `file_name` to an ID that is stable across runs, treating `file:/...` and `file:///...` as equal."""
    return xxhash64(replace("file_name", lit(":///"), lit(":/")))


def _read_text(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.option("recursiveFileLookup", True).text(location)


def _select_lines_with_metadata(text: DataFrame) -> DataFrame:
    return text.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_modification_time AS landed_at",
        "_metadata.file_block_start AS block",
        "value AS line_text",
    ).withColumn("file_id", _file_id())


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of files arriving in a directory tree. Each micro-batch can be passed to `number_lines`."""
    # With the default maxFileAge, Spark ignores files that are over a week older than the latest one.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _select_lines_with_metadata(reader.text(folder))


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Return each line's `file_id`, `file_name`, `landed_at`, `line_text` and 1-based `line_no` within its file.

    The first pass counts lines per block, and the second offsets each line by the counts of the preceding blocks.
    Both passes must see the same splits, as they do in a micro-batch. The result is the same for any set of splits.
    """
    indexed_df = lines_df.withColumn("position", monotonically_increasing_id())
    cumulative_window = Window.partitionBy("file_id").orderBy("block")
    offsets_df = materialize(
        indexed_df.groupBy("file_id", "block")
        .agg(count("*").alias("n_lines"), F.max("position").alias("last"))
        .select(
            "file_id",
            "block",
            (F.sum("n_lines").over(cumulative_window) - col("last")).alias("shift"),
        )
    )
    # Each block fits in one input partition, so the join needs no salting even without a broadcast.
    lookup_df = (
        broadcast(offsets_df)
        if is_broadcastable(offsets_df, MAX_BROADCAST_BLOCKS)
        else offsets_df
    )
    joined_df = indexed_df.join(lookup_df, ["file_id", "block"])
    return joined_df.selectExpr(
        "file_id", "file_name", "landed_at", "position + shift AS line_no", "line_text"
    )


def read_numbered_lines(spark: SparkSession, location: str) -> DataFrame:
    return number_lines(
        pin_file_splits(_select_lines_with_metadata(_read_text(spark, location)))
    )


def read_lines_after_first(spark: SparkSession, location: str) -> DataFrame:
    """Read `file_id` and `line_text` in a single pass, skipping the first line of each file."""
    with session_settings(spark, _TASK_PER_BLOCK_SETTINGS):
        lines_df = pin_file_splits(
            _select_lines_with_metadata(_read_text(spark, location)).select(
                "file_id", "block", "line_text"
            )
        )
    indexed_df = lines_df.withColumn(
        "position", monotonically_increasing_id() % _MAX_ROWS_PER_PARTITION
    )
    return indexed_df.filter("block > 0 OR position > 0").select("file_id", "line_text")


def read_first_lines(spark: SparkSession, location: str) -> DataFrame:
    """Return each file's `file_id`, `file_name`, `landed_at` and `first_line`; the last two are null for empty files.

    Each file is read by its own task, which stops after the first line.
    """
    text_df = _read_text(spark, location)
    with session_settings(spark, _TASK_PER_FILE_SETTINGS):
        first_rows_df = pin_file_splits(
            first_row_per_partition(_select_lines_with_metadata(text_df))
        )
    first_lines_df = first_rows_df.filter("block = 0").selectExpr(
        "file_id", "landed_at", "line_text AS first_line"
    )
    return materialize(
        list_input_files(text_df)
        .withColumn("file_id", _file_id())
        .join(first_lines_df, "file_id", "full")
    )
