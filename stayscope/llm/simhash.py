"""Near-duplicate detection using SimHash fingerprints and single-wildcard signatures.

A fingerprint is the bitwise majority of the hashes of a text's word shingles (Charikar, 2002). Fingerprints
within Hamming distance `max_distance` share an edge, and each connected component is a near-duplicate group.

When split into `max_distance // 2 + 1` segments, two such fingerprints have at least one segment that differs by
at most one bit. Each segment is therefore indexed once per bit, with that bit as a wildcard. Rows are joined on
signature and their full Hamming distance is verified, so there are no false negatives.

Exact duplicates share a fingerprint and are indexed once. Skewed signatures are split into tiles of bounded size,
and each task returns a spanning forest of the edges it finds instead of every matching pair.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    getbit,
    inline,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stayscope.llm.components import connected_components
from stayscope.llm.expressions import text_or_empty
from stayscope.llm.frames import limit_arrow_batch_size, look_up
from stayscope.llm.kernels.hamming import majority_bits, spanning_links
from stayscope.llm.kernels.shingles import shingle_hashes
from stayscope.llm.removal import filter_retained_rows
from stayscope.sources.storage import delete_staged, stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_SIZE = 32_768


def _row_key() -> Column:
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"))


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's key and signed 64-bit SimHash, computed from the XXH64 of all shingles, including repeats.

    ASCII letters are lowercased. A text shorter than a shingle counts as one shingle; a text with no words hashes to 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(
                1,
                "fingerprint",
                majority_bits(shingle_hashes(batch["text"], shingle_words)),
            )

    texts = limit_arrow_batch_size(docs).select(
        _row_key().alias("row"), text_or_empty().cast("binary").alias("text")
    )
    return texts.mapInArrow(
        fingerprint_batches,
        StructType([texts.schema["row"]]).add("fingerprint", "long"),
    )


def _split_segments(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per fingerprint and segment, with its bit range (`low` to `high`) and masked `value`."""
    n_segments = max_distance // 2 + 1
    segments = []
    for i in range(n_segments):
        low = 64 * i // n_segments
        end = 64 * (i + 1) // n_segments
        value = shiftleft(shiftrightunsigned("fingerprint", low), 64 - (end - low))
        value = shiftrightunsigned(value, 64 - end)
        segments.append(
            struct(
                lit(low).alias("low"), lit(end - 1).alias("high"), value.alias("value")
            )
        )
    return fingerprints.select("fingerprint", inline(array(*segments)))


def _build_signatures(segments: DataFrame) -> DataFrame:
    """Build a signature per segment and wildcard bit, on the left join side if the bit is 0 and the right otherwise.

    This keeps identical segments from matching on every wildcard. They match only on the first, whose rows
    are emitted on both sides.
    """
    variants = segments.withColumn("bit", explode(sequence("low", "high")))
    sides = when(col("bit") == col("low"), array(lit(False), lit(True))).otherwise(
        array(getbit("value", "bit") == 1)
    )
    signature = xxhash64("bit", expr("value & ~shiftleft(1L, bit)"))
    return variants.withColumn("signature", signature).withColumn(
        "is_right", explode(sides)
    )


def _build_tiles(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Build the `(tile, is_right, fingerprint)` index. Each side of a skewed signature is salted into blocks of about
    `tile_size` rows, and blocks are replicated so that every left/right pair of blocks shares one tile.
    """
    segments = _split_segments(fingerprints, max_distance)
    skewed_segments = (
        segments.groupBy("low", "high", "value")
        .count()
        .filter(col("count") > tile_size)
    )
    block_counts = (
        _build_signatures(skewed_segments)
        .groupBy("signature")
        .agg(
            *(
                ceil(
                    F.sum(when(col("is_right") == is_right, col("count"))) / tile_size
                ).alias(name)
                for name, is_right in (("n_left", False), ("n_right", True))
            )
        )
    )
    index = _build_signatures(segments).select("signature", "is_right", "fingerprint")
    index = look_up(index, block_counts, "signature", "left").fillna(
        1, ["n_left", "n_right"]
    )

    def select_by_side(left: Column, right: Column) -> Column:
        return when(col("is_right"), right).otherwise(left)

    n_left = col("n_left")
    n_right = col("n_right")
    other_block = col("other")
    own_block = pmod(xxhash64("fingerprint"), select_by_side(n_left, n_right))
    replicated = index.withColumn(
        "other", explode(sequence(lit(0), select_by_side(n_right, n_left) - 1))
    )
    tile = xxhash64(
        "signature",
        select_by_side(own_block, other_block),
        select_by_side(other_block, own_block),
    )
    return replicated.select(tile.alias("tile"), "is_right", "fingerprint")


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Given distinct fingerprints, return edges `(a, b)` with the same components as all pairs within `max_distance`."""
    if not 0 <= max_distance < 64:
        raise ValueError(f"The distance must be 0 to 63 bits, not {max_distance}")
    tiles = (
        _build_tiles(fingerprints, max_distance, tile_size)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiles.mapInArrow(
        partial(spanning_links, max_distance=max_distance), "a long, b long"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> DataFrame:
    """Return each input row's key (`row`), its `fingerprint` and the key of its group's representative (`first`)."""
    rows = stage(_compute_fingerprints(docs, shingle_words), "fingerprints")
    min_row_key = F.min(
        struct(col("row.doc_id").isNull().alias("no_id"), "row")
    ).row.alias("row")
    fingerprints = stage(
        rows.groupBy("fingerprint").agg(min_row_key), "fingerprint-classes"
    )
    roots = connected_components(
        link_fingerprints(fingerprints, max_distance, tile_size)
    ).toDF("fingerprint", "root")
    groups = fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    groups = stage(groups, "fingerprint-groups")
    representatives = look_up(
        groups.drop("row"),
        groups.groupBy("root").agg(min_row_key).toDF("root", "first"),
        "root",
    )
    return look_up(rows, representatives.drop("root"), "fingerprint")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (16 hex digits) and `component_id` for each input row.

    `component_id` is the group's smallest `doc_id`, or null if all its IDs are null. Texts with no words
    have fingerprint zero and are matched like any other. Texts are read once and never shuffled.
    """
    return _assign_components(docs, shingle_words, max_distance, tile_size).select(
        col("row.doc_id").alias("doc_id"),
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Deduplicate to exactly one row per group, keeping the row with the smallest `doc_id` and all its columns."""
    components = _assign_components(docs, shingle_words, max_distance, tile_size)
    # Exact duplicate rows share a key, so a duplicated representative needs both a keep and a drop decision.
    counts = components.groupBy(
        "row", (col("row") == col("first")).alias("is_first")
    ).count()
    is_kept = explode(
        expr("if(is_first AND count > 1, array(true, false), array(is_first))")
    ).alias("kept")
    decisions = stage(
        counts.select("row.doc_id", col("row").alias("key"), is_kept), "verdicts"
    )
    deduplicated = filter_retained_rows(docs, _row_key(), decisions)
    delete_staged(decisions)
    return deduplicated
