"""A bitmap pre-filter that keeps most unmatched rows out of a join's shuffle when the keys are too many to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    getbit,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
)

from panelcast.cluster import materialize

# The bitmap uses at least 2**5 bits per key, capped at 32 MB to bound the broadcast size. At the cap, 28 million
# keys give a false positive rate of 10%.
SPARE_BITS, MAX_BITS = 5, 28

# Spark's bitmap aggregate builds pages of 2**15 bits.
_PAGE_BITS = 15


class BitmapFilter:
    """A single-hash Bloom filter over `keys`, which should be materialized. Saturation only adds false positives."""

    def __init__(self, keys: DataFrame):
        self._types = [field.dataType for field in keys.schema]
        self._bits = min(keys.count().bit_length() + SPARE_BITS, MAX_BITS)
        page, position = self._place([keys[name] for name in keys.columns])
        # Shuffle the positions first. With map-side aggregation, every task would send its own full bitmap.
        positions = (
            keys.select(page.alias("page"), position.alias("position"))
            .distinct()
            .repartition("page")
        )
        self._pages = materialize(
            positions.groupBy("page").agg(
                bitmap_construct_agg("position").alias("flags")
            )
        )

    def split(
        self, rows: DataFrame, key: Sequence[Column]
    ) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into possible matches on `key` and definite non-matches. Each scans `rows` without a shuffle."""
        page, position = self._place(key)
        hashed = rows.select(
            struct("*").alias("row"),
            page.alias("page"),
            position.cast("int").alias("position"),
        )
        joined = hashed.join(broadcast(self._pages), "page", "left")
        byte = conv(
            F.hex(substring("flags", shiftright("position", 3) + 1, 1)), 16, 10
        ).cast("int")
        might_match = getbit(byte, col("position") % 8).eqNullSafe(1)
        return joined.where(might_match).select("row.*"), joined.where(
            ~might_match
        ).select("row.*")

    def _place(self, key: Sequence[Column]) -> tuple[Column, Column]:
        """Return a key's bitmap page and bit position. Casts first, as equal numbers of different types hash differently."""
        typed_key = [
            column.try_cast(data_type)
            for column, data_type in zip(key, self._types, strict=True)
        ]
        bit_index = shiftrightunsigned(xxhash64(*typed_key), 64 - self._bits)
        return shiftright(bit_index, _PAGE_BITS), bit_index % (1 << _PAGE_BITS)
