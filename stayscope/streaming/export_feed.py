"""Stream export lines, emitting each line once and only after its file's metadata row is available.

Lines that arrive before their metadata are buffered by batch ID, and a small table tracks the pending files and
batches. The first micro-batch that finds a file's metadata also emits its buffered lines.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from stayscope.operators.joins import lookup_join
from stayscope.sources.exports import Exports
from stayscope.sources.storage import (
    exists,
    is_broadcastable,
    create_local_df,
    materialize,
)
from stayscope.sources.tables import EXPORT_FILES, EXPORT_LINES, overwrite_table
from stayscope.sources.versioned import VersionedTable
from stayscope.streaming.runner import Pace, start


def pending_files_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of files with buffered lines, with one row per file and batch."""
    return VersionedTable(
        spark,
        f"{output}/waiting",
        "file_id bigint, batch_id bigint",
        ["file_id", "batch_id"],
    )


def _get_ready_exports(
    batch_df: DataFrame, batch_id: int, files_source: str, output: str
) -> Exports:
    spark = batch_df.sparkSession
    # Snapshot the file metadata, or a row arriving mid-batch could cause a line to be both buffered and loaded.
    files_df = materialize(EXPORT_FILES.read(spark, files_source))
    known_ids_df = files_df.select("file_id")
    can_broadcast = is_broadcastable(files_df)
    buffer_path = f"{output}/parked/batch_id={batch_id}"
    overwrite_table(
        lookup_join(
            batch_df.filter("file_id IS NOT NULL"),
            known_ids_df,
            "file_id",
            can_broadcast,
            "left_anti",
        ),
        buffer_path,
    )

    pending_table = pending_files_table(spark, output)
    pending_df = pending_table.read(before=batch_id)
    new_pending_df = (
        spark.read.schema(EXPORT_LINES.schema)
        .parquet(buffer_path)
        .select("file_id")
        .distinct()
    )
    new_pending_df = new_pending_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
    pending_table.replace(
        pending_df.join(known_ids_df, "file_id", "left_anti").unionByName(
            new_pending_df
        ),
        batch_id,
    )

    ready_df = pending_df.join(known_ids_df, "file_id", "left_semi")
    ready_paths = [
        f"{output}/parked/batch_id={ready_batch_id}"
        for (ready_batch_id,) in ready_df.select("batch_id").distinct().collect()
    ]
    if not ready_paths:
        return Exports(files_df, batch_df)
    buffered_df = spark.read.schema(EXPORT_LINES.schema).parquet(*ready_paths)
    ready_ids_df = ready_df.select("file_id").distinct()
    return Exports(
        files_df,
        batch_df.unionByName(
            lookup_join(
                buffered_df, ready_ids_df, "file_id", is_broadcastable(ready_ids_df)
            )
        ),
    )


def start_export_stream(
    spark: SparkSession,
    lines_path: str,
    files_source: str,
    output: str,
    config: Pace,
    write_batch: Callable[[Exports, int], None],
) -> StreamingQuery:
    """Call `write_batch` with each micro-batch's lines plus any buffered lines that are now ready. File metadata is
    reloaded for every batch, so ready lines are emitted when new lines arrive or when the stream restarts.
    """
    # Only a new file triggers a micro-batch, so write an empty file to this second source to force one.
    trigger_path = f"{output}/wake_ups"
    if (
        not exists(spark, trigger_path)
        or not pending_files_table(spark, output).read().isEmpty()
    ):
        create_local_df(spark, [], EXPORT_LINES.schema).write.mode("append").parquet(
            trigger_path
        )
    stream_df = EXPORT_LINES.stream(
        spark, lines_path, config.files_per_batch
    ).unionByName(EXPORT_LINES.stream(spark, trigger_path))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            _get_ready_exports(batch_df, batch_id, files_source, output), batch_id
        )

    return start(stream_df, process_batch, output, config)
