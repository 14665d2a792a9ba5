"""Deterministic random sampling based on a seed, a stream name and a row's key.

Unlike ``rand``, hashing gives a row the same value regardless of partitioning, ordering or task retries,
and adding rows does not change the values drawn for existing rows.
"""

import json
from collections.abc import Mapping, Sequence
from hashlib import sha256
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    concat,
    expr,
    from_json,
    get,
    least,
    lit,
    pmod,
    sort_array,
    transform,
    when,
    xxhash64,
)


class RandomDraws:
    """Random values for rows identified by the ``key`` columns. Each ``stream`` name gives independent draws."""

    def __init__(self, seed: int | str, *key: str):
        self._seed = seed
        self._key = [expr(f"CAST({column} AS bigint)") for column in key]

    def below(self, stream: str, bound: Column | int, *salts: Column) -> Column:
        """Draw a uniform integer from 0 to ``bound - 1``. ``salts`` distinguish multiple draws from one stream."""
        stream_seed = int.from_bytes(
            sha256(f"{self._seed}/{stream}".encode()).digest()[:8], signed=True
        )
        return pmod(xxhash64(lit(stream_seed), *self._key, *salts), lit(bound))

    def between(self, stream: str, low: int, high: Column | int) -> Column:
        """Draw a uniform ``int`` from ``low`` to ``high``, inclusive."""
        return (self.below(stream, high - low + 1) + low).cast("int")

    def choices(self, stream: str, size: int, options: Sequence[str]) -> list[Column]:
        """Sample ``size`` options independently, with replacement."""
        population = _array_literal(options)
        return [
            get(population, self.below(f"{stream} {i}", len(options)).cast("int"))
            for i in range(size)
        ]

    def weighted(self, stream: str, weights: Mapping[str, int]) -> Column:
        """Sample one key of ``weights`` with probability proportional to its weight."""
        draw = self.below(stream, sum(weights.values()))
        cum_weights = accumulate(weights.values())
        return coalesce(
            *(when(draw < bound, option) for option, bound in zip(weights, cum_weights))
        )

    def distinct_below(self, stream: str, size: Column, bound: Column | int) -> Column:
        """Sample ``min(size, bound)`` distinct integers below ``bound``; every ordered sample is equally likely.

        Each step draws an index into the remaining values and skips those already sampled, so the cost
        depends only on ``size`` and not on the population size.
        """

        def sample_next(sampled: Column, _: Column) -> Column:
            index = self.below(stream, bound - F.size(sampled), F.size(sampled))
            value = aggregate(
                sort_array(sampled),
                index,
                lambda acc, x: when(x <= acc, acc + 1).otherwise(acc),
            )
            return concat(sampled, array(value))

        steps = array_repeat(lit(0), least(size, lit(bound)).cast("int"))
        return aggregate(steps, expr("CAST(array() AS array<bigint>)"), sample_next)

    def distinct_choices(
        self, stream: str, size: Column, options: Sequence[str]
    ) -> Column:
        """Return an array of ``size`` options sampled without replacement."""
        indices = self.distinct_below(stream, size, len(options))
        return transform(
            indices, lambda index: get(_array_literal(options), index.cast("int"))
        )


def _array_literal(options: Sequence[str]) -> Column:
    """Build an array literal in a single JVM call; ``lit`` would make one call per element."""
    return from_json(lit(json.dumps(options)), "array<string>")
