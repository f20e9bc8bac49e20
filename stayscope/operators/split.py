"""A stratified split with exact sizes that does not sort or shuffle the rows.

Each row gets a seeded hash of its key, and the lowest hashes in each class go to training. The cutoff
hash that fills a class's quota is found by counting hashes by prefix and refining the prefix twelve bits
per pass. The split is then a simple per-row comparison against that cutoff.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, shiftright, when

from stayscope.functions.literals import sql_name
from stayscope.functions.sampling import SEED
from stayscope.operators.joins import lookup_join
from stayscope.sources.storage import cached, is_broadcastable, materialize

# The fraction of rows held out for validation, and the minimum row count per class and per split.
TEST_SIZE = 0.2
MIN_ROWS = 2

_CLASSES = (0, 1)
_PREFIX_SHIFTS = (52, 40, 28, 16, 4, 0)
_DUPLICATE_THRESHOLD = 100
_COPIES_PER_PIECE = 100_000


@dataclass(frozen=True)
class _PrefixBucket:
    """A bucket of `size` hashes that equal `prefix` when shifted right; `wanted` of them go to training."""

    prefix: int
    shift: int
    size: int
    wanted: int

    @property
    def last_ticket(self) -> int:
        return ((self.prefix + 1) << self.shift) - 1


def _training_fraction(test_size: float) -> Fraction:
    if not 0 < test_size < 1:
        raise ValueError(f"test_size lies strictly between 0 and 1, not {test_size}")
    return 1 - Fraction(str(test_size))


def _ticket(key: Sequence[str], seed: int) -> Column:
    # xxhash64 skips nulls, so also hash a null indicator for each key column.
    hash_inputs = [
        expr for name in map(sql_name, key) for expr in (name, f"{name} IS NULL")
    ]
    return F.expr(f"xxhash64({int(seed)}L, {', '.join(hash_inputs)})")


def training_quotas(
    class_sizes: Mapping[int, int], test_size: float = TEST_SIZE
) -> dict[int, int]:
    """Return the number of training rows per class, allocated by the largest remainder method."""
    train_fraction = _training_fraction(test_size)
    if min(class_sizes.values()) < MIN_ROWS:
        raise ValueError(
            f"Each class needs at least {MIN_ROWS} rows, but the classes have {dict(class_sizes)}"
        )
    total = sum(class_sizes.values())
    n_train = math.floor(train_fraction * total)
    if min(n_train, total - n_train) < MIN_ROWS:
        raise ValueError(
            f"Each side of the split needs at least {MIN_ROWS} rows, but {total} rows give fewer"
        )
    quotas = {label: n_train * size // total for label, size in class_sizes.items()}
    by_remainder = sorted(
        class_sizes, key=lambda label: (-(n_train * class_sizes[label] % total), label)
    )
    for label in by_remainder[: n_train - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    label: str,
    key: Sequence[str] | None,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Return the rows labelled 0 or 1, with `split` set to "train" or "validation".

    The assignment depends only on the keys and the seed. Without a key, a row is identified by its values
    and its index among duplicates, which costs one shuffle.
    """
    labelled_df = df.filter(col(label).isin(*_CLASSES))
    if not key:
        numbered_df = materialize(_number_copies(labelled_df))
        return stratified_split(
            numbered_df, label, numbered_df.columns, test_size, seed
        ).drop("_copy")

    key_hash = _ticket(key, seed)
    with cached(
        labelled_df.select(
            col(label).cast("int").alias("label"), key_hash.alias("ticket")
        )
    ) as hashes_df:
        cutoffs = _find_split_cutoffs(hashes_df, test_size)
    is_train = lit(False)
    for label_value, cutoff in cutoffs.items():
        is_train |= (col(label) == label_value) & (key_hash <= cutoff)
    return labelled_df.withColumn(
        "split", when(is_train, "train").otherwise("validation")
    )


def _find_split_cutoffs(hashes_df: DataFrame, test_size: float) -> dict[int, int]:
    counts = _count_prefixes(hashes_df, _PREFIX_SHIFTS[0])
    quotas = training_quotas(
        {label: counts[label].total() for label in _CLASSES}, test_size
    )
    buckets = {
        label: _find_cutoff_bucket(counts[label], _PREFIX_SHIFTS[0], quota)
        for label, quota in quotas.items()
        if quota
    }
    for shift in _PREFIX_SHIFTS[1:]:
        unresolved = {
            label: bucket
            for label, bucket in buckets.items()
            if bucket.wanted < bucket.size
        }
        if not unresolved:
            break
        bucket_filter = " OR ".join(
            f"(label = {label} AND shiftright(ticket, {bucket.shift}) = {bucket.prefix}L)"
            for label, bucket in unresolved.items()
        )
        counts = _count_prefixes(hashes_df.filter(bucket_filter), shift)
        buckets |= {
            label: _find_cutoff_bucket(counts[label], shift, bucket.wanted)
            for label, bucket in unresolved.items()
        }
    if any(bucket.wanted < bucket.size for bucket in buckets.values()):
        raise ValueError("The split key is not unique")
    return {label: bucket.last_ticket for label, bucket in buckets.items()}


def _count_prefixes(hashes_df: DataFrame, shift: int) -> dict[int, Counter]:
    """Count hashes by class and prefix. Collects at most 4096 counts per class to the driver."""
    counts = {label: Counter() for label in _CLASSES}
    for label, prefix, count in (
        hashes_df.groupBy("label", shiftright("ticket", shift)).count().collect()
    ):
        counts[label][prefix] = count
    return counts


def _find_cutoff_bucket(counts: Counter, shift: int, wanted: int) -> _PrefixBucket:
    for prefix, size in sorted(counts.items()):
        if wanted <= size:
            return _PrefixBucket(prefix, shift, size, wanted)
        wanted -= size
    raise RuntimeError("The table changed while it was being split")


def stratified_split_by_group(
    df: DataFrame,
    group_col: str,
    label: str,
    key: Sequence[str],
    test_size: float = TEST_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Split each group independently, as `stratified_split` would, sharing the passes across all groups.

    The cutoffs stay in a DataFrame, so there can be any number of groups. No minimum group size is enforced.
    `group_col` must not contain nulls.
    """
    labelled_df = df.filter(col(label).isin(*_CLASSES))
    hashed_rows_df = labelled_df.withColumns(
        {"_label": col(label).cast("int"), "_ticket": _ticket(key, seed)}
    )
    with cached(hashed_rows_df.select(group_col, "_label", "_ticket")) as hashes_df:
        initial_counts_df = hashes_df.groupBy(
            group_col,
            "_label",
            shiftright("_ticket", _PREFIX_SHIFTS[0]).alias("_prefix"),
        ).count()
        buckets_df = materialize(
            _find_cutoff_buckets_by_group(
                _with_quotas(initial_counts_df, group_col, test_size),
                group_col,
                _PREFIX_SHIFTS[0],
            )
        )
        can_broadcast = is_broadcastable(buckets_df)
        for shift in (*_PREFIX_SHIFTS[1:], None):
            unresolved_df = buckets_df.filter("_wanted < _size")
            if unresolved_df.isEmpty():
                break
            if shift is None:
                raise ValueError("The split key is not unique")
            in_bucket = F.expr(
                "_label = _class AND shiftright(_ticket, _shift) = _prefix"
            )
            candidates_df = lookup_join(
                hashes_df, unresolved_df, group_col, can_broadcast, where=in_bucket
            )
            counts_df = candidates_df.groupBy(
                group_col,
                "_label",
                "_wanted",
                shiftright("_ticket", shift).alias("_prefix"),
            ).count()
            buckets_df = materialize(
                buckets_df.filter("_wanted = _size").unionByName(
                    _find_cutoff_buckets_by_group(counts_df, group_col, shift)
                )
            )
    joined_df = lookup_join(
        hashed_rows_df,
        buckets_df,
        group_col,
        can_broadcast,
        "left",
        F.expr("_label = _class"),
    )
    split_expr = (
        "if(shiftright(_ticket, _shift) <= _prefix, 'train', 'validation') AS split"
    )
    return joined_df.selectExpr(*map(sql_name, df.drop("split").columns), split_expr)


def _with_quotas(counts_df: DataFrame, group_col: str, test_size: float) -> DataFrame:
    """Add `_wanted`, the class's quota as in `training_quotas`. With two classes, this is its rounded share."""
    numerator, denominator = _training_fraction(test_size).as_integer_ratio()
    group_window = Window.partitionBy(group_col)
    sizes = {
        "_n": F.sum("count").over(group_window),
        "_n_ones": F.expr("sum(count * _label)").over(group_window),
    }
    n_train = f"(cast(_n AS decimal(19)) * {numerator} div {denominator})"
    positive_quota = (
        f"((cast(_n_ones AS decimal(19)) * {n_train} * 2 + _n - 1) div (2 * _n))"
    )
    return counts_df.withColumns(sizes).withColumn(
        "_wanted",
        F.expr(f"if(_label = 1, {positive_quota}, {n_train} - {positive_quota})"),
    )


def _find_cutoff_buckets_by_group(
    counts_df: DataFrame, group_col: str, shift: int
) -> DataFrame:
    """Find the prefix at which the quota is reached, per group and class. A class has at most 4096 prefixes."""
    n_before = F.sum("count").over(
        Window.partitionBy(group_col, "_label").orderBy("_prefix")
    ) - col("count")
    cutoffs_df = counts_df.withColumn("_wanted", col("_wanted") - n_before).filter(
        "_wanted BETWEEN 1 AND count"
    )
    return cutoffs_df.selectExpr(
        group_col,
        "_label AS _class",
        "_prefix",
        f"{shift} AS _shift",
        "count AS _size",
        "_wanted",
    )


def _number_copies(df: DataFrame) -> DataFrame:
    """Add `_copy`, a zero-based index among duplicate rows. Heavily duplicated rows are exploded in chunks."""
    counts_df = df.groupBy(*map(sql_name, df.columns)).agg(
        F.count("*").alias("_copies")
    )
    chunks_df = counts_df.withColumn(
        "_first", _explode_range(lit(0), col("_copies"), _COPIES_PER_PIECE)
    )
    # The chunks are tiny until they are exploded, so Spark needs an explicit partition count.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_skewed = col("_copies") > _DUPLICATE_THRESHOLD
    rebalanced_df = chunks_df.filter(~is_skewed).unionByName(
        chunks_df.filter(is_skewed).repartition(n_partitions)
    )
    end = least(col("_copies"), col("_first") + _COPIES_PER_PIECE)
    return rebalanced_df.withColumn(
        "_copy", _explode_range(col("_first"), end, 1)
    ).drop("_copies", "_first")


def _explode_range(start: Column, end: Column, step: int) -> Column:
    return explode(sequence(start.cast("bigint"), end - 1, lit(step).cast("bigint")))
