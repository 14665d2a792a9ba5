"""Many-to-one joins that stay eligible for skew join handling in adaptive query execution (AQE).

Spark splits a skewed join partition only if both sides come directly from a shuffle and no downstream
operator relies on the join's partitioning. A plain join to an aggregate on the same key violates the first
condition, and a downstream aggregate on that key violates the second; either leaves the hot key in one task.
Each lookup therefore also compares a hash of the key with a per-join salt. This does not change the result, but gives
the join a partitioning that no adjacent operator shares. Spark still broadcasts small tables automatically.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_alias_counter = count()


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with at most one row per join key. Keys containing a null never match."""
    join_keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_looked_up_{key}" for key in join_keys}
    salt = next(_alias_counter)
    conditions = [f"{key} = {alias}" for key, alias in key_aliases.items()]
    conditions.append(
        f"hash('{salt}', {join_keys[0]}) = hash('{salt}', {key_aliases[join_keys[0]]})"
    )
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(" AND ".join(conditions)), how
    ).drop(*key_aliases.values())


def mark(df: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row has a match in ``keys``, which must have no duplicates."""
    joined_df = lookup_join(
        df, keys.selectExpr("*", f"true AS {flag_col}"), keys.columns
    )
    return joined_df.withColumn(flag_col, expr(f"{flag_col} IS NOT NULL"))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
