"""A Bloom filter for pre-filtering a large table by a set of keys without a shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillmart.storage.scratch import materialize

_KEYS_PER_WORD = 4
_MAX_WORDS = 2**21


class KeyBloomFilter:
    """A Bloom filter over a materialized table's `key` column. Each key sets three bits of one 64-bit word.

    At most `max_words` words are broadcast, regardless of the key count. The false positive rate
    rises as the filter fills up, but there are no false negatives.
    """

    def __init__(self, keys: DataFrame, key: str, max_words: int = _MAX_WORDS):
        key_hash = xxhash64(key)
        one = lit(1).cast("long")
        positions = (
            shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12)
        )
        self._bits = reduce(
            lambda a, b: a.bitwiseOR(b),
            (call_function("shiftleft", one, pos) for pos in positions),
        )
        self._word = pmod(
            shiftright(key_hash, 18),
            lit(min(max_words, 1 + keys.count() // _KEYS_PER_WORD)),
        )
        self._words = materialize(
            keys.groupBy(self._word.alias("_word")).agg(
                bit_or(self._bits).alias("_bits")
            )
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus any false positives."""
        return self._where(df, self._passes())

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter (the complement of `candidates`)."""
        return self._where(df, ~self._passes())

    def _passes(self) -> Column:
        return col("_bits").bitwiseAND(self._bits).eqNullSafe(self._bits)

    def _where(self, df: DataFrame, condition: Column) -> DataFrame:
        joined = df.withColumn("_word", self._word).join(
            broadcast(self._words), "_word", "left"
        )
        return joined.filter(condition).select(*df.columns)
