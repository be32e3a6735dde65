"""Integer keys packed into bitmaps, so that millions of them fit in a small broadcast.

A packed key set has one row per non-empty block of 1,024 consecutive ids. The key column keeps
its name but holds the block number and a bitmap with one bit per id. The encoding is exact, and
can replace a plain key set as the right-hand side of the functions in ``joins``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct
from pyspark.sql.types import IntegralType, StructType

# Approximate size of one block in a join hash table.
BLOCK_BYTES = 200

_WORDS_PER_BLOCK = 16
_PACKED_FIELDS = ["_key_block", "_key_words"]


def can_pack(keys: DataFrame) -> bool:
    """Return whether the first column has an integral type."""
    return isinstance(keys.schema[0].dataType, IntegralType)


def is_packed(keys: DataFrame) -> bool:
    """Return whether the first column has the schema produced by ``pack_keys``."""
    data_type = keys.schema[0].dataType
    return isinstance(data_type, StructType) and data_type.names == _PACKED_FIELDS


def pack_keys(keys: DataFrame) -> DataFrame:
    """Pack the non-null values of the first column into bitmaps, grouped by the other columns."""
    key, *group_cols = keys.columns
    block, word, bit = _bit_position_sql(key)
    word_exprs = (
        f"bit_or(if({word} = {n}, shiftleft(1L, {bit}), 0L))"
        for n in range(_WORDS_PER_BLOCK)
    )
    return (
        keys.filter(f"`{key}` IS NOT NULL")
        .groupBy(expr(f"{block} AS _key_block"), *group_cols)
        .agg(expr(f"array({', '.join(word_exprs)}) AS _key_words"))
        .select(struct(*_PACKED_FIELDS).alias(key), *group_cols)
    )


def contains_key_sql(packed_col: str, key_col: str) -> str:
    """Return a SQL equi-join condition that tests whether ``packed_col`` contains ``key_col``."""
    block, word, bit = _bit_position_sql(key_col)
    return f"{block} = {packed_col}._key_block AND getbit({packed_col}._key_words[{word}], {bit}) = 1"


def _bit_position_sql(key_col: str) -> tuple[str, str, str]:
    """Return SQL expressions for an id's block number, word index and bit index."""
    key_sql = f"bigint(`{key_col}`)"
    return (
        f"shiftright({key_sql}, 10)",
        f"int(shiftright({key_sql}, 6) & 15)",
        f"int({key_sql} & 63)",
    )
