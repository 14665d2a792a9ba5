"""Bitsets for filtering a large table without shuffling it.

A set of integers is stored as a sparse table of non-zero 64-bit words. Row numbers are stored exactly. Other keys
are hashed into a fixed number of bits, so lookups may return false positives but never false negatives.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_get, broadcast, col, expr, shiftright, xxhash64

from stageflow.sources.scratch import materialize_with_count

MAX_BROADCAST_WORDS = 2**20
_BITSET_SIZE = 2**25


@dataclass(frozen=True)
class BitSet:
    """A set of 64-bit integers. Null is never a member."""

    words: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, bit_index: Column) -> "BitSet":
        """Materialize the set of ``bit_index`` values. Sets larger than ``MAX_BROADCAST_WORDS`` use a sort-merge join."""
        words, num_words = materialize_with_count(_words(rows, bit_index))
        if not num_words:
            return cls(words.limit(0))
        return cls(
            words.hint("broadcast" if num_words <= MAX_BROADCAST_WORDS else "merge")
        )

    def members(self, rows: DataFrame, bit_index: Column) -> DataFrame:
        """Return the rows whose ``bit_index`` is in the set."""
        return rows.join(
            self.words, _matches_word_index(bit_index) & _is_bit_set(bit_index), "semi"
        )

    def others(self, rows: DataFrame, bit_index: Column) -> DataFrame:
        """Return the rows whose ``bit_index`` is not in the set."""
        return rows.join(
            self.words, _matches_word_index(bit_index) & _is_bit_set(bit_index), "anti"
        )

    def mark(self, rows: DataFrame, bit_index: Column, name: str) -> DataFrame:
        """Add a boolean column ``name`` indicating whether each row's ``bit_index`` is in the set."""
        joined_df = rows.join(self.words, _matches_word_index(bit_index), "left")
        return joined_df.withColumn(name, _is_bit_set(bit_index).eqNullSafe(True)).drop(
            "_word", "_bits"
        )


def hash_to_bit_index(*values: Column) -> Column:
    """Hash the values to a bit index, in a range small enough that the bitset can always be broadcast."""
    return xxhash64(*values).bitwiseAND(_BITSET_SIZE - 1)


def approx_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` on all columns of ``keys``, allowing false positives.

    Rows with the same key are all kept or all dropped, so this is a safe prefilter for an aggregate or join on that key.
    """
    return approx_split_by_keys(rows, keys)[0]


def approx_split_by_keys(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``approx_semi_join`` matches and the rest. ``keys`` is recomputed per use, so keep it cheap."""
    # Equal values of different types hash differently, so cast both sides to their common type.
    common_schema = rows.select(*keys.columns).union(keys).schema
    bit_index = hash_to_bit_index(
        *(col(field.name).cast(field.dataType) for field in common_schema)
    )
    bitset = BitSet(broadcast(_words(keys, bit_index)))
    return bitset.members(rows, bit_index), bitset.others(rows, bit_index)


def _words(rows: DataFrame, bit_index: Column) -> DataFrame:
    grouped = rows.select(bit_index.alias("number")).groupBy(
        expr("shiftright(number, 6) AS _word")
    )
    return grouped.agg(expr("bit_or(shiftleft(1L, int(number & 63))) AS _bits"))


def _matches_word_index(bit_index: Column) -> Column:
    return shiftright(bit_index, 6) == col("_word")


def _is_bit_set(bit_index: Column) -> Column:
    return bit_get("_bits", bit_index.bitwiseAND(63).cast("int")) == 1
