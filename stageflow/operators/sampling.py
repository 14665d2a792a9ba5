"""Random sampling from large pools by row index, so that each sample is an equi-join rather than a scan of the pool."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode_outer

from stageflow.functions.draws import RandomDraws
from stageflow.operators.joins import lookup_join
from stageflow.operators.ordered import count_preceding, with_window_columns


def sample_from_pool(
    df: DataFrame,
    pool: DataFrame,
    partition_by: Sequence[str],
    id_column: str,
    sample_size: Column,
    rng: RandomDraws,
) -> DataFrame:
    """For each row of ``df``, sample ``sample_size`` pool rows that match on ``partition_by``, or all if there are fewer.

    ``id_column`` identifies a pool row. Sampling is uniform and without replacement. The result has one row per
    input row and ``seat_no`` (starting at 1), with the pool's columns and the pool size in ``choices``.
    ``seat_no`` and the pool's columns are null when the matching pool is empty.
    """
    pool = with_window_columns(pool, partition_by, [id_column], place=count_preceding())
    if partition_by:
        pool_sizes = pool.groupBy(*partition_by).agg(expr("count(*) AS choices"))
        df = lookup_join(df, pool_sizes, partition_by).fillna(0, ["choices"])
    else:
        df = df.withColumn("choices", lit(pool.count()).cast("bigint"))
    indices = rng.distinct_below(id_column, sample_size, col("choices"))
    samples = df.select("*", posexplode_outer(indices).alias("seat_no", "place"))
    return (
        lookup_join(samples, pool, [*partition_by, "place"])
        .drop("place")
        .withColumn("seat_no", expr("seat_no + 1"))
    )
