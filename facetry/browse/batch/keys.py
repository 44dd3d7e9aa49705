"""Compact, collision-free keys: one integer *code* per filter, bit-packed into bigint columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetry.browse.batch.slots import FilterSlot
from facetry.frames import explode_variants
from facetry.operators.ordering import add_row_numbers
from facetry.operators.skew import lookup_join
from facetry.sources.scratch import materialize

# Broadcast a filter's selected values if their estimated size is within this limit.
MAX_BROADCAST_BYTES = 4 * 1024 * 1024

_BYTES_PER_ENTRY = 64
_BITS_PER_WORD = 63


class KeyLayout:
    """Assigns each filter position a bit field in one of the ``words``, sized for its max code."""

    def __init__(self, max_codes: Mapping[int, int]):
        self.words, self._fields, bit_offset = [], {}, 0
        for position, max_code in max_codes.items():
            width = max_code.bit_length()
            if not self.words or bit_offset + width > _BITS_PER_WORD:
                self.words.append(f"word_{len(self.words)}")
                bit_offset = 0
            self._fields[position] = (
                self.words[-1],
                bit_offset,
                ((1 << width) - 1) << bit_offset,
            )
            bit_offset += width

    def blank(self, rows: DataFrame) -> DataFrame:
        """Add the key columns with every code initialized to 0."""
        return rows.withColumns(dict.fromkeys(self.words, F.lit(0).cast("bigint")))

    def code(self, slot: FilterSlot) -> Column:
        """Extract a filter's code from the packed key."""
        word, shift, mask = self._fields[slot.position]
        return F.shiftright(F.col(word).bitwiseAND(mask), shift)

    def packed(self, rows: DataFrame, slot: FilterSlot) -> DataFrame:
        """Pack the ``code`` column into the filter's bit field and drop it. Null becomes 0."""
        word, shift, mask = self._fields[slot.position]
        bits = F.shiftleft(F.zeroifnull("code").cast("bigint"), shift)
        return rows.withColumn(
            word, F.col(word).bitwiseAND(~mask).bitwiseOR(bits)
        ).drop("code")

    def only(self, slots: Sequence[FilterSlot]) -> list[Column]:
        """Return the key columns with all filters except ``slots`` masked out."""
        masks = dict.fromkeys(self.words, 0)
        for slot in slots:
            word, _, mask = self._fields[slot.position]
            masks[word] |= mask
        return [F.col(word).bitwiseAND(mask) for word, mask in masks.items()]


class PickListEncoder:
    """Dictionary-encodes the values in each slot's ``wants`` column of ``picks``, starting at 1."""

    def __init__(self, slots: Sequence[FilterSlot], picks: DataFrame):
        variants = [
            {"slot": F.lit(slot.position), "values": F.col(slot.wants)}
            for slot in slots
        ]
        values = picks.select(explode_variants(variants)).select(
            "slot", F.explode("values").alias("value")
        )
        codes = add_row_numbers(values.dropna().distinct(), ["value"], "code", ["slot"])
        self._codes = materialize(codes)
        estimated_bytes = F.sum(F.octet_length("value") + _BYTES_PER_ENTRY)
        stats = (
            self._codes.groupBy("slot").agg(F.max("code"), estimated_bytes).collect()
        )
        self._largest = {position: max_code for position, max_code, _ in stats}
        self._bytes = {position: size for position, _, size in stats}

    def largest_code(self, slot: FilterSlot) -> int:
        """Return the filter's largest code, which is its number of distinct selected values."""
        return self._largest.get(slot.position, 0)

    def coded(self, rows: DataFrame, slot: FilterSlot) -> DataFrame:
        """Replace the filter column with its ``code``, or null if the value is never selected."""
        lookup_df = self._codes.filter(F.col("slot") == slot.position)
        lookup_df = lookup_df.select(F.col("value").alias(slot.cell), "code")
        if self._bytes.get(slot.position, 0) <= MAX_BROADCAST_BYTES:
            return rows.join(F.broadcast(lookup_df), slot.cell, "left").drop(slot.cell)
        return lookup_join(rows, lookup_df, [slot.cell], "left").drop(slot.cell)
