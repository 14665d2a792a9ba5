"""Skew-tolerant ordered window functions for groups that may be too large for one task.

``Window.partitionBy(key)`` sends every row of a key to one task. This module range-partitions rows by
(key, order) into slices of similar size, so a hot key spans many slices and a typical key fits in one. Windows
are evaluated within each slice. The few keys that cross a slice boundary get one partial aggregate per slice, and
the same window over those aggregates gives the carryover from the other slices. The data is shuffled once.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    from_json,
    get,
    lit,
    sort_array,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from stageflow.functions.times import JSON_TIMESTAMP_OPTIONS
from stageflow.session import rows_per_task
from stageflow.sources.scratch import materialize, materialize_with_count

_SLICES_PER_PARTITION = 4
_MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 20
_PRECEDING_FRAME = "{window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function over the SQL expression ``value`` that can be computed slice by slice.

    ``over`` evaluates it over a window, ``summary`` aggregates a slice into one value, and ``merge``
    combines the result within the row's own slice (``near``) with the carryover from other slices (``far``).
    """

    value: str
    over: str
    summary: str
    merge: str


def sum_preceding(value: str) -> SlicedWindowFunction:
    """Sum ``value`` over the preceding rows in the group, returning 0 if there are none."""
    return SlicedWindowFunction(
        value,
        f"sum({{value}}) OVER ({_PRECEDING_FRAME})",
        "sum({value})",
        "nvl({near}, 0) + nvl({far}, 0)",
    )


def count_preceding() -> SlicedWindowFunction:
    return sum_preceding("1")


def min_preceding(value: str) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        value,
        f"min({{value}}) OVER ({_PRECEDING_FRAME})",
        "min({value})",
        "least({near}, {far})",
    )


def lag_non_null(value: str) -> SlicedWindowFunction:
    """Get the last non-null ``value`` from the preceding rows in the group."""
    summary = "max_by({value}, {position}) FILTER (WHERE {value} IS NOT NULL)"
    return SlicedWindowFunction(
        value,
        f"last({{value}}) IGNORE NULLS OVER ({_PRECEDING_FRAME})",
        summary,
        "nvl({near}, {far})",
    )


def lead_value(value: str) -> SlicedWindowFunction:
    """Get ``value`` from the next row in the group. ``value`` must never be null."""
    return SlicedWindowFunction(
        value,
        "lead({value}) OVER ({window})",
        "min_by({value}, {position})",
        "nvl({near}, {far})",
    )


def group_size() -> SlicedWindowFunction:
    return SlicedWindowFunction(
        "1",
        f"sum({{value}}) OVER ({_UNBOUNDED_FRAME})",
        "sum({value})",
        "nvl({far}, {near})",
    )


def with_window_columns(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    **columns: SlicedWindowFunction,
) -> DataFrame:
    """Add window ``columns`` partitioned on the ``by`` columns, or over all rows if ``by`` is empty.

    ``order`` lists SQL expressions (ascending, nulls first) that must uniquely order the rows of each group.
    The input is materialized and counted first, so pass only the columns that are needed. Input that
    fits in one task is processed as a single slice.
    """
    sliced_df, row_count = materialize_with_count(rows.selectExpr("*", "0 AS _slice"))
    boundaries = _sample_slice_boundaries(sliced_df, by, order, row_count)
    if boundaries:
        sliced_df = _assign_slices(sliced_df, [*by, *order], boundaries)
    window = f"PARTITION BY {', '.join([*by, '_slice'])} ORDER BY {', '.join(order)}"
    local_exprs = (
        f"{spec.over.format(value=spec.value, window=window)} AS _near_{name}"
        for name, spec in columns.items()
    )
    result = sliced_df.selectExpr("*", *local_exprs)
    if boundaries:
        # Safe to broadcast: at most two keys per slice touch a boundary, so there are at most 2 * _MAX_SLICES rows.
        carryover_df = broadcast(
            _compute_slice_carryover(sliced_df, by, order, boundaries, columns)
        )
        join_condition = " AND ".join(
            f"{column} <=> _carried_{column}" for column in [*by, "_slice"]
        )
        result = result.join(carryover_df, expr(join_condition), "left")
    merged_exprs = (
        f"{spec.merge.format(near=f'_near_{name}', far=f'_far_{name}' if boundaries else 'NULL')} AS {name}"
        for name, spec in columns.items()
    )
    return result.selectExpr(*rows.columns, *merged_exprs)


def with_row_number(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    output_col: str,
    after: int = 0,
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at ``after + 1``."""
    numbered_df = with_window_columns(
        rows, by, order, **{output_col: count_preceding()}
    )
    return numbered_df.withColumn(output_col, expr(f"{output_col} + {after}L + 1"))


def with_blocks(rows: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add a zero-based ``block`` index that splits each group's ordered rows into chunks that fit in one task."""
    numbered_df = with_row_number(rows, by, order, "block", after=-1)
    return numbered_df.withColumn(
        "block", expr(f"block DIV {rows_per_task(rows.sparkSession)}")
    )


def iter_blocks(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield one DataFrame per ``block``, in order. The input is written once, and each reads only its own partition."""
    rows = materialize(rows, partition_by="block")
    for block_index in range(rows.selectExpr("nvl(max(block) + 1, 0)").first()[0]):
        yield rows.filter(col("block") == block_index)


@dataclass(frozen=True)
class _SliceBoundaries:
    """Sorted slice start ``positions`` as an array literal, and the hash of the group key at each boundary."""

    positions: Column
    position_type: DataType
    key_hashes: list[int]


def _named_struct_sql(expressions: Sequence[str]) -> str:
    fields = ", ".join(
        f"'f{i}', {expression}" for i, expression in enumerate(expressions)
    )
    return f"named_struct({fields})"


def _key_hash_sql(by: Sequence[str]) -> str:
    return f"xxhash64({', '.join(by or ['0'])})"


def _sample_slice_boundaries(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], row_count: int
) -> _SliceBoundaries | None:
    """Pick evenly spaced boundaries from a bounded sample. They affect load balancing, never the result."""
    spark = rows.sparkSession
    max_useful_slices = _SLICES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    num_slices = min(
        ceil(row_count / rows_per_task(spark)), max_useful_slices, _MAX_SLICES
    )
    if num_slices <= 1:
        return None
    sample_df = rows.sample(
        min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count), seed=0
    ).selectExpr(
        f"{_named_struct_sql([*by, *order])} AS position",
        f"{_key_hash_sql(by)} AS key_hash",
    )
    quantiles_sql = f"transform(sequence(1L, {num_slices - 1}), n -> get(probes, int(n * size(probes) / {num_slices})))"
    positions_json, key_hashes = (
        sample_df.selectExpr("sort_array(collect_list(struct(*))) AS probes")
        .selectExpr(f"array_compact({quantiles_sql}) AS cuts")
        .select(to_json("cuts.position", JSON_TIMESTAMP_OPTIONS), "cuts.key_hash")
        .first()
    )
    position_type = sample_df.schema["position"].dataType.toNullable()
    positions = sort_array(
        from_json(lit(positions_json), ArrayType(position_type), JSON_TIMESTAMP_OPTIONS)
    )
    return (
        _SliceBoundaries(positions, position_type, key_hashes) if key_hashes else None
    )


def _assign_slices(
    rows: DataFrame, sort_exprs: Sequence[str], boundaries: _SliceBoundaries
) -> DataFrame:
    """Set ``_slice`` to the number of boundaries at or before each row, using a codegen-friendly binary search."""
    rows = rows.withColumn(
        "_position", expr(_named_struct_sql(sort_exprs)).cast(boundaries.position_type)
    )
    for bit in reversed(range(len(boundaries.key_hashes).bit_length())):
        candidate_slice = col("_slice") + (1 << bit)
        reached_boundary = get(boundaries.positions, candidate_slice - 1) <= col(
            "_position"
        )
        rows = rows.withColumn(
            "_slice", when(reached_boundary, candidate_slice).otherwise(col("_slice"))
        )
    return rows.drop("_position")


def _compute_slice_carryover(
    sliced_df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    boundaries: _SliceBoundaries,
    columns: Mapping[str, SlicedWindowFunction],
) -> DataFrame:
    """For each slice of a key that touches a boundary, compute the window results over that key's other slices."""
    partial_aggs = (
        expr(
            spec.summary.format(
                value=f"({spec.value})", position=_named_struct_sql(order)
            )
        ).alias(name)
        for name, spec in columns.items()
    )
    window = (
        f"PARTITION BY {', '.join(by)} ORDER BY _slice" if by else "ORDER BY _slice"
    )
    return (
        sliced_df.filter(
            f"{_key_hash_sql(by)} IN ({', '.join(f'{key_hash}L' for key_hash in set(boundaries.key_hashes))})"
        )
        .groupBy(*by, "_slice")
        .agg(*partial_aggs)
        .selectExpr(
            *(f"{column} AS _carried_{column}" for column in [*by, "_slice"]),
            *(
                f"{spec.over.format(value=name, window=window)} AS _far_{name}"
                for name, spec in columns.items()
            ),
        )
    )
