"""Partitioning and join optimizations for cases where Spark's default plan performs poorly."""

from collections.abc import Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

# Must be a power of two because the salt is computed with a bit mask.
_NUM_SALT_BUCKETS = 32
# Target input bytes per task and the task count cap. 4 MiB of compressed input can hold a
# million narrow rows.
_TASK_BYTES, _MAX_TASKS = 4 << 20, 20_000
# Spark's size estimate exceeds this threshold when a table's size is unknown.
_UNKNOWN_BYTES = 2**62
# Maximum number of 64-bit words in the Bloom filter, and bits set per key within a single word.
_FILTER_WORDS, _FILTER_BITS = 2**20, 3


def spread(df: DataFrame, key: Column | str) -> DataFrame:
    """Hash-partition by `key` over the session's full number of shuffle partitions.

    Adaptive query execution (AQE) coalesces partitions by size. That leaves most cores idle when
    rows are small but expensive to process, as in model fitting.
    """
    spark = df.sparkSession
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return df.repartition(
        int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")), key
    )


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate a partition count from the input file sizes, with at least one per core."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    sizes = (
        scan.stats().sizeInBytes()
        for scan in scans
        if scan.nodeName() == "LogicalRelation"
    )
    num_tasks = ceil(sum(size for size in sizes if size < _UNKNOWN_BYTES) / _TASK_BYTES)
    return max(
        min(num_tasks, _MAX_TASKS), df.sparkSession.sparkContext.defaultParallelism
    )


def join_salted(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], by: str
) -> DataFrame:
    """Perform a many-to-one inner join, salted with a hash of column `by` to reduce skew."""
    salted_df = rows.withColumn("salt", F.hash(by).bitwiseAND(_NUM_SALT_BUCKETS - 1))
    replicated_df = lookup_df.withColumn(
        "salt", explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_df, [*join_keys, "salt"]).drop("salt")


def find_common_keys(
    stored_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the distinct keys of `stored_df` that also occur in `batch_df`.

    Keys are deduplicated before any shuffle, so hot keys cause no skew. If the batch is small
    enough to broadcast, Spark pushes the semi join below that aggregation, next to the scan.
    """
    batch_keys = batch_df.select(*key).distinct()
    return stored_df.select(*key).distinct().join(batch_keys, list(key), "left_semi")


def prefilter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Prefilter `stored_df` with a Bloom filter of the batch keys, without shuffling `stored_df`.

    Returns every matching row plus a few false positives. The filter's size is bounded regardless
    of the batch size.
    """
    key_hash = xxhash64(
        *(col(name).cast(stored_df.schema[name].dataType) for name in key)
    )
    word_index = shiftrightunsigned(key_hash, 6 * _FILTER_BITS) % _FILTER_WORDS
    bit_offsets = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_FILTER_BITS)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), offset)
        for offset in bit_offsets
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = batch_df.groupBy(word_index.alias("word")).agg(
        bit_or(mask).alias("bits")
    )
    might_contain = (word_index == col("word")) & (col("bits").bitwiseAND(mask) == mask)
    return stored_df.join(broadcast(bloom_filter), might_contain, "left_semi")


def filter_to_batch_time_range(
    stored_df: DataFrame, batch_df: DataFrame, time_column: str
) -> DataFrame:
    """Filter stored rows to the batch's inclusive time range, using predicate pushdown."""
    micros = unix_micros(time_column)
    bounds = batch_df.agg(F.min(micros), F.max(micros)).first()
    min_ts, max_ts = (timestamp_micros(lit(bound).cast("long")) for bound in bounds)
    return stored_df.filter(col(time_column).between(min_ts, max_ts))
