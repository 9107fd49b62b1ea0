"""A Bloom filter that prunes rows before a shuffle join when the key set is too large to broadcast."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amberline.functions.sql import alias_exprs
from amberline.session import materialize

# A 512-bit block allows two bytes per key, for a false positive rate of about 1 in 200.
_WORDS_PER_BLOCK, _KEYS_PER_BLOCK = 8, 32
# Cap the broadcast bitset at 64 MiB. Beyond that capacity, the false positive rate rises.
_MAX_BLOCKS = 1 << 20

_WORD_INDEX_EXPR = f"int(shiftright(_hash, 24) & {_WORDS_PER_BLOCK - 1})"
_BIT_MASK_EXPR = (
    "("
    + " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))" for n in range(4)
    )
    + ")"
)


@dataclass(frozen=True)
class BloomFilter:
    """A null-safe blocked Bloom filter, stored as one row per block. Each key sets four bits of one word."""

    key_types: dict[str, str]
    blocks: int
    words: DataFrame

    @classmethod
    def of(cls, keys_df: DataFrame, num_keys: int) -> "BloomFilter":
        """Build a filter sized for about `num_keys` keys. Duplicate keys are allowed."""
        key_types = dict(keys_df.dtypes)
        num_blocks = min(num_keys // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
        words_sql = ", ".join(
            f"bit_or(if({_WORD_INDEX_EXPR} = {n}, {_BIT_MASK_EXPR}, 0L))"
            for n in range(_WORDS_PER_BLOCK)
        )
        words_df = (
            _with_hash_and_block(keys_df, key_types, num_blocks)
            .groupBy("_block")
            .agg(*alias_exprs(_words=f"array({words_sql})"))
        )
        return cls(key_types, num_blocks, materialize(words_df))

    def passed(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus a few false positives."""
        return self._where(df, "IS TRUE")

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return the complement of `passed`: rows that definitely have no matching key."""
        return self._where(df, "IS NOT TRUE")

    def _where(self, df: DataFrame, truth_test: str) -> DataFrame:
        return (
            _with_hash_and_block(df, self.key_types, self.blocks)
            .join(F.broadcast(self.words), "_block", "left")
            .where(
                f"((~_words[{_WORD_INDEX_EXPR}] & {_BIT_MASK_EXPR}) = 0) {truth_test}"
            )
            .select(*df.columns)
        )


def _with_hash_and_block(
    df: DataFrame, key_types: dict[str, str], num_blocks: int
) -> DataFrame:
    # Cast first, because equal values of different types can hash differently.
    key_sql = ", ".join(
        f"try_cast({name} AS {sql_type})" for name, sql_type in key_types.items()
    )
    hashed_df = df.select("*", *alias_exprs(_hash=f"xxhash64({key_sql})"))
    return hashed_df.select(
        "*", *alias_exprs(_block=f"shiftrightunsigned(_hash, 32) % {num_blocks}")
    )
