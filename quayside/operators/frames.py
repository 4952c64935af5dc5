"""Domain-independent DataFrame transformations."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, pmod, struct, xxhash64

_SALT_BUCKETS = 4096

# A partition is skewed above this multiple of the mean size. Small row counts neither cause skew nor justify a task.
_SKEW_FACTOR = 1.1
_MIN_SKEW_ROWS = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Combine DataFrames with `union_all`, prepending a `label_column` that holds each one's name."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns for use in filters or joins, blocking predicate pushdown on them.

    After `withColumn`, Spark inlines a column's expression into every filter that it pushes down, and so
    evaluates it several times. It cannot push those filters through a generator, and this one emits one row per input row.
    """
    return df.select(
        "*",
        inline(array(struct(*[value.alias(name) for name, value in columns.items()]))),
    )


def split_skewed(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split `df` into evenly distributed rows, repartitioned by `keys`, and rows in partitions skewed by a hot key.

    This scans the keys once and collects one count per shuffle partition.
    """
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partition_id = pmod(F.hash(*keys), lit(num_partitions))
    partition_sizes = dict(df.groupBy(partition_id).count().collect())
    row_count = sum(partition_sizes.values())
    skew_threshold = _SKEW_FACTOR * row_count / num_partitions + _MIN_SKEW_ROWS
    is_skewed = partition_id.isin(
        [index for index, size in partition_sizes.items() if size > skew_threshold]
    )
    # AQE would coalesce partitions by compressed size, giving a task more rows the better they compress.
    num_tasks = min(
        num_partitions,
        max(spark.sparkContext.defaultParallelism, row_count // _MIN_SKEW_ROWS),
    )
    return df.filter(~is_skewed).repartition(num_tasks, *keys), df.filter(is_skewed)


def with_group_min(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return each row's `keys` and `value_column`, with its group's minimum value as `least` and the `group_size`.

    A window over the keys would put a whole group in one task. Instead, each group is salted and pre-aggregated,
    so the window sees only one row per salt bucket. No rows are replicated, so small groups incur no extra cost.
    """
    salted_keys = [*keys, "salt"]
    salted_df = df.select(
        *keys,
        value_column,
        pmod(xxhash64(value_column), lit(_SALT_BUCKETS)).alias("salt"),
    ).repartition(*salted_keys)
    window = Window.partitionBy(*keys)
    group_stats = (
        salted_df.groupBy(*salted_keys)
        .agg(F.min(value_column).alias("least"), count("*").alias("group_size"))
        .withColumns(
            {
                "least": F.min("least").over(window),
                "group_size": F.sum("group_size").over(window),
            }
        )
    )
    return salted_df.join(group_stats, salted_keys).drop("salt")
