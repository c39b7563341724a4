"""Skew-tolerant joins, ranks and lags that stay parallel when one key holds a third of the rows.

A cup, a name shared by ad hoc teams or one busy page can dominate a table. A window partitioned by
such a hot key would send all its rows to one task; these helpers get the same results in parallel.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    floor,
    greatest,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from pitchledger.functions import ColumnOrName
from pitchledger.sources.storage import materialize, materialize_with_metrics

# Limits on the size of a broadcast table and on the rows of one group processed by a single task.
MAX_BROADCAST_BYTES = 32 * 2**20
MAX_GROUP_ROWS = 500_000

# Maximum build-side size per partition for using a shuffle hash join instead of a sort-merge join.
MAX_HASHED_BYTES = 32 * 2**20

# A shuffle join salts a key that holds more than 1 / SPLIT_KEYS of all rows, but creates no salt
# buckets much smaller than ROWS_PER_PART.
SPLIT_KEYS = 20_000
ROWS_PER_PART = 1_000

_BYTES_PER_FIELD = 24
_BLOOM_FILTER_BITS = 2**25
_PROBES_PER_TASK = 500

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Lookup:
    """A materialized table with few rows per key, for joins whose other side has hot keys.

    Attributes:
        table: the rows, materialized in shared storage.
        size: a conservative (high) estimate of the in-memory size in bytes; 0 if empty.
        measured: the additional aggregate metrics requested for the table.
    """

    table: DataFrame
    size: int
    measured: dict

    @classmethod
    def of(cls, rows: DataFrame, **metric_exprs: Column) -> "Lookup":
        """Eagerly materialize ``rows`` and collect the size estimate and requested metrics."""
        row_text = concat_ws("", *(col(name).cast("string") for name in rows.columns))
        row_bytes = octet_length(row_text) + _BYTES_PER_FIELD * len(rows.columns)
        metric_exprs["size"] = zeroifnull(F.sum(row_bytes))
        table, metrics = materialize_with_metrics(rows, **metric_exprs)
        return cls(table, metrics["size"], metrics)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size <= MAX_BROADCAST_BYTES

    def view(self, transform: Transform) -> "Lookup":
        """Return a renamed, filtered or projected lookup with the original size and metrics."""
        return replace(self, table=transform(self.table))

    def join_onto(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        counts: DataFrame | None = None,
        hashed: bool = False,
    ) -> DataFrame:
        """Return ``rows.join(table, keys, how)`` for an inner, left, semi or anti join.

        A small table is broadcast. Otherwise the rows of each hot key are salted with a hash of all
        their columns, and the table's rows for that key are replicated to every salt bucket.
        Pass ``counts``, the ``count`` of ``rows`` per key, to save a scan. For a narrow table, set
        ``hashed`` to use a shuffle hash join and skip sorting ``rows`` if partitions fit in memory.
        """
        keys = list(keys)
        if self.is_small:
            return rows.join(broadcast(self.table), keys, how)

        counts = rows.groupBy(*keys).count() if counts is None else counts
        total_rows = counts.agg(F.sum("count")).scalar()
        required_buckets = ceil(
            col("count") / greatest(total_rows / SPLIT_KEYS, lit(ROWS_PER_PART))
        )
        # There are at most SPLIT_KEYS hot keys, so they are safe to broadcast.
        hot_keys = counts.select(*keys, required_buckets.alias("_parts")).where(
            "_parts > 1"
        )
        hot_keys = broadcast(materialize(hot_keys))
        num_buckets = coalesce("_parts", lit(1))
        salted_rows, replicated_lookup = (
            df.join(hot_keys, keys, "left").withColumn("_salt", salt).drop("_parts")
            for df, salt in (
                (rows, pmod(xxhash64(struct("*")), num_buckets)),
                (self.table, explode(sequence(lit(0), num_buckets - 1))),
            )
        )
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        if hashed and self.size <= num_partitions * MAX_HASHED_BYTES:
            replicated_lookup = replicated_lookup.hint("shuffle_hash")
        return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Eagerly materialize one side of a join and mark it for broadcast if it is small enough.

    Broadcasting avoids shuffling the other side. A larger table uses a regular join, in which Spark
    splits skewed partitions.
    """
    lookup = Lookup.of(rows)
    return broadcast(lookup.table) if lookup.is_small else lookup.table


def sift(
    rows: DataFrame, reference: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose keys may be in ``reference`` and those that definitely are not.

    The reference keys are broadcast as a bounded-size Bloom filter, so ``rows`` is not shuffled.
    """
    bit_index = pmod(xxhash64(*keys), lit(_BLOOM_FILTER_BITS)).cast("int")
    word_index = shiftright(bit_index, 6)
    bit_offset = bit_index % 64
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_offset)
    bloom_filter = materialize(
        reference.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
    )
    joined = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_contain = bit_get(zeroifnull("_bits"), bit_offset) == 1
    return joined.where(might_contain).select(rows.columns), joined.where(
        ~might_contain
    ).select(rows.columns)


def with_group_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    having: Column | None = None,
    **totals: Column,
) -> DataFrame:
    """Add group aggregates to each row, like a window, without sending a whole group to one task.

    Only the rows of groups that meet the aggregate condition ``having`` are kept. Keys must not be
    null.
    """
    keep_condition = lit(True) if having is None else having
    agg_exprs = (total.alias(name) for name, total in totals.items())
    group_totals = Lookup.of(
        rows.groupBy(*group_cols)
        .agg(count("*").alias("count"), keep_condition.alias("_kept"), *agg_exprs)
        .where("_kept")
        .drop("_kept")
    )
    return group_totals.view(lambda table: table.drop("count")).join_onto(
        rows, group_cols, counts=group_totals.table
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table with one row per key so that Spark's skew join optimization applies.

    Adaptive query execution splits a skewed partition only when both sides come directly from a
    shuffle, which a lookup just aggregated by the same keys does not. Rebalancing adds that
    shuffle, along with runtime size statistics that let Spark choose a broadcast join instead.
    """
    return rows.join(
        lookup.hint("rebalance"), keys if isinstance(keys, str) else list(keys), how
    )


def apply_by_group_size(
    rows: DataFrame,
    group_cols: Sequence[str],
    small_group_fn: Transform,
    large_group_fn: Transform,
    limit: int | None = None,
    stored: bool = False,
) -> DataFrame:
    """Apply ``small_group_fn`` to groups of up to ``limit`` rows, ``large_group_fn`` to the rest.

    Both transforms must give the same result. The first may process a group in one task, which is
    cheaper; the second must not, and its extra shuffles apply only to the groups that need them.
    Set ``stored`` if ``rows`` is already materialized, to avoid materializing it again.
    """
    # Comparing keys as structs makes the join null-safe.
    group_key = struct(*group_cols)
    group_sizes = rows.groupBy(*group_cols).agg(count("*").alias("_size"))
    hot_keys = Lookup.of(
        group_sizes.where(col("_size") > (limit or MAX_GROUP_ROWS)).select(
            group_key.alias("_group")
        )
    )
    if not hot_keys.size:
        return small_group_fn(rows)
    keyed_rows = (rows if stored else materialize(rows)).withColumn("_group", group_key)
    small_groups, large_groups = (
        hot_keys.join_onto(keyed_rows, ["_group"], how).drop("_group")
        for how in ("left_anti", "left_semi")
    )
    return small_group_fn(small_groups).unionByName(
        large_group_fn(materialize(large_groups))
    )


def estimate_partition_count(rows: DataFrame, group_cols: Sequence[str]) -> int | None:
    """Estimate how many bounded-size partitions are needed, or ``None`` if a group exceeds one.

    The estimate is based on a sample, so use it only to choose between equivalent plans.
    """
    samples_per_task = min(_PROBES_PER_TASK, MAX_GROUP_ROWS)
    sample_counts = (
        rows.select(*group_cols)
        .sample(samples_per_task / MAX_GROUP_ROWS, seed=0)
        .groupBy(*group_cols)
        .count()
    )
    total_count, max_count = sample_counts.agg(
        zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
    ).first()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        None
        if max_count > samples_per_task
        else max(math.ceil(total_count / samples_per_task), parallelism)
    )


def top_n_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies a row number limit before the shuffle, so each input partition sends at most
    ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("place", row_number).where(col("place") <= n)


def with_rank(
    rows: DataFrame,
    group_cols: Sequence[str],
    rank_cols: Sequence[str],
    stored: bool = False,
) -> DataFrame:
    """Add ``place``, the rank by descending ``rank_cols``, with gaps after ties (1, 2, 2, 4).

    For very large groups, only the distinct combinations of ``rank_cols`` are ranked. Small integers
    such as points and goals have few combinations regardless of group size. Set ``stored`` if
    ``rows`` is already materialized, to avoid materializing it again.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(*map(desc, rank_cols))

    def rank_rows(small_groups: DataFrame) -> DataFrame:
        return small_groups.withColumn("place", F.rank().over(rank_window))

    def rank_combinations(large_groups: DataFrame) -> DataFrame:
        rank = F.sum("count").over(rank_window) - col("count") + 1
        rank_lookup = (
            large_groups.groupBy(*group_cols, *rank_cols)
            .count()
            .withColumn("place", rank.cast("int"))
        )
        return join_lookup(
            large_groups, rank_lookup.drop("count"), [*group_cols, *rank_cols], "inner"
        )

    return apply_by_group_size(
        rows, group_cols, rank_rows, rank_combinations, stored=stored
    )


def with_row_index(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Add ``position``, a global 0-based row index in the given order, using a distributed sort."""
    id_cols = {"_part": spark_partition_id(), "_serial": monotonically_increasing_id()}
    sorted_rows = materialize(rows.orderBy(*order).withColumns(id_cols))
    # Only these statistics, one row per partition, are sorted in a single task and broadcast.
    partition_stats = sorted_rows.groupBy("_part").agg(
        count("*").alias("size"), F.min("_serial").alias("first")
    )
    preceding_count = F.sum("size").over(Window.orderBy("_part")) - col("size")
    offsets = partition_stats.select(
        "_part", (preceding_count - col("first")).alias("_offset")
    )
    return sorted_rows.join(broadcast(offsets), "_part").select(
        *rows.columns, (col("_serial") + col("_offset")).alias("position")
    )


def with_previous_value(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column
) -> DataFrame:
    """Add ``previous``: the last non-null ``value`` among the preceding rows with the same keys.

    A very large group is sorted across the cluster and split into equal-sized blocks. The window
    runs within each block, and only the block's last non-null value is carried forward. Keys must
    not be null.
    """

    def get_previous_non_null(
        column: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return last(column, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def process_small_groups(small_groups: DataFrame) -> DataFrame:
        return small_groups.withColumn(
            "previous", get_previous_non_null(value, keys, order)
        )

    def process_large_groups(large_groups: DataFrame) -> DataFrame:
        block_id = floor(col("position") / MAX_GROUP_ROWS)
        indexed_rows = with_row_index(large_groups, [*keys, *order]).withColumn(
            "_block", block_id
        )
        block_key = [*keys, "_block"]
        last_value = max_by(value, when(value.isNotNull(), struct(*order)))
        carry_over_values = (
            indexed_rows.groupBy(*block_key)
            .agg(last_value.alias("_closing"))
            .select(
                *block_key,
                get_previous_non_null(col("_closing"), keys, ["_block"]).alias(
                    "_opening"
                ),
            )
        )
        return (
            indexed_rows.withColumn(
                "_inside", get_previous_non_null(value, block_key, order)
            )
            .join(carry_over_values, block_key)
            .select(*rows.columns, coalesce("_inside", "_opening").alias("previous"))
        )

    return apply_by_group_size(rows, keys, process_small_groups, process_large_groups)
