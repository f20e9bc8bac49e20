"""Pack tokenized documents into as few fixed-capacity training sequences as possible.

Only documents longer than a sequence are split. Spark computes a histogram of piece lengths, from which `bin_plan`
fixes the dominant sets and packs the rest with best-fit. Spark then ranks the pieces within each length and joins
them to their planned positions. The whole corpus is thus one bin-packing instance, regardless of its partitioning.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stayscope.functions.literals import sql_name
from stayscope.llm.bin_plan import BinRun, plan_bins
from stayscope.llm.expressions import valid_text
from stayscope.llm.frames import limit_arrow_batch_size, unique_column_name
from stayscope.llm.kernels.arrays import (
    binary_array,
    byte_sizes,
    sizes_to_offsets,
    slice_by_budget,
    ranges,
)
from stayscope.llm.kernels.bpe import BYTES_PER_STEP, Encoder, Vocabulary
from stayscope.sources.storage import create_local_df, stage

CAPACITY = 4096
# The plan is broadcast and has a few runs per length, so limiting the capacity bounds its size.
MAX_CAPACITY = 1 << 17


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each row, append `end_id`, and split the result into pieces of `capacity` tokens plus a remainder.

    Returns `doc_id`, `piece` (0-based), `start`, `length` and `ids`, the token ids as little-endian unsigned 32-bit
    integers. A null or empty text yields one piece containing only `end_id`.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for batch_slice in slice_by_budget(
                byte_sizes(batch["text"]), BYTES_PER_STEP
            ):
                ids, offsets = encoder.encode(batch["text"][batch_slice])
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
                n_tokens = np.diff(offsets) + 1
                n_pieces = -(-n_tokens // capacity)
                row = np.repeat(np.arange(len(n_tokens)), n_pieces)
                piece = ranges(np.zeros_like(n_tokens), n_pieces)
                length = np.minimum(n_tokens[row] - piece * capacity, capacity)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][batch_slice].take(row),
                        "piece": piece.astype(np.int32),
                        "start": piece * capacity,
                        "length": length,
                        "ids": binary_array(ids, 4 * sizes_to_offsets(length)).cast(
                            pa.binary()
                        ),
                    }
                )

    texts = limit_arrow_batch_size(docs).select("doc_id", valid_text().alias("text"))
    piece_schema = StructType.fromDDL("piece int, start long, length long, ids binary")
    return texts.mapInArrow(
        tokenize_batches, StructType([texts.schema["doc_id"], *piece_schema])
    )


def _with_rank(pieces: DataFrame, rank_col: str, row_col: str) -> DataFrame:
    """Add a 0-based rank within each length. Lengths are salted so that a frequent one does not skew a task."""
    salt_col = unique_column_name(pieces, "block")
    offset_col = unique_column_name(pieces, "before")
    n_salts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_hash = when(col("doc_id").isNotNull(), xxhash64("doc_id", "piece")).otherwise(
        xxhash64(row_col)
    )
    salted = pieces.withColumn(salt_col, pmod(row_hash, lit(n_salts)))
    cumsum = F.sum("count").over(Window.partitionBy("length").orderBy(salt_col))
    offsets = (
        salted.groupBy("length", salt_col)
        .count()
        .select("length", salt_col, (cumsum - col("count")).alias(offset_col))
    )
    local_rank = row_number().over(
        Window.partitionBy("length", salt_col).orderBy("doc_id", "piece", row_col)
    )
    ranked = salted.withColumn(rank_col, local_rank).join(offsets, ["length", salt_col])
    return ranked.withColumn(rank_col, col(offset_col) + col(rank_col) - 1).drop(
        salt_col, offset_col
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add `sequence_id` and `offset`, both 0-based and without gaps, to rows with `doc_id`, `piece` and `length`.

    Every row gets its own position, including duplicates. Rows with a null or zero length are dropped; a length
    above the capacity raises an error. All columns are staged once and shuffled once, so drop unneeded columns
    first.
    """
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(f"The capacity must be 1 to {MAX_CAPACITY}, not {capacity}")
    row_col, rank_col, run_col = (
        unique_column_name(pieces, base_name) for base_name in ("row", "rank", "run")
    )
    # Staging the row id keeps tie-breaking deterministic across task retries.
    staged = stage(
        pieces.filter(col("length") > 0).withColumn(
            row_col, monotonically_increasing_id()
        ),
        "pieces",
    )
    histogram = staged.groupBy(least("length", lit(capacity + 1))).count().collect()
    plan = plan_bins(dict(map(tuple, histogram)), capacity)
    runs = create_local_df(
        pieces.sparkSession,
        plan,
        ", ".join(f"{field} long" for field in BinRun._fields),
    )

    length, first_rank, first_bin, n_bins, per_bin, first_offset = (
        col(run_col)[field] for field in BinRun._fields
    )
    rank_in_run = col(rank_col) - first_rank
    in_run = (
        (col("length") == length)
        & (rank_in_run >= 0)
        & (rank_in_run < n_bins * per_bin)
    )
    position_cols = {
        "sequence_id": first_bin + call_function("div", rank_in_run, per_bin),
        "offset": first_offset + rank_in_run % per_bin * length,
    }
    joined = _with_rank(staged, rank_col, row_col).join(
        broadcast(runs.select(struct("*").alias(run_col))), in_run
    )
    passthrough_cols = [
        sql_name(name) for name in pieces.columns if name.lower() not in position_cols
    ]
    return joined.withColumns(position_cols).select(*passthrough_cols, *position_cols)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, `ids`, and the `doc_ids` and `offsets` of its pieces.

    A trainer needs the offsets to mask cross-document attention. Group size is bounded by the capacity.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("members")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        aggregate("members.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("members.doc_id").alias("doc_ids"),
        col("members.offset").alias("offsets"),
    )
