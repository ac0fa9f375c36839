"""Aggregates over a low-cardinality column whose values are known in advance."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


class TagBitmask:
    """Aggregate the ``tags`` present in a group's ``column`` into an integer bitmask.

    Unlike ``count_distinct`` or ``collect_set``, this is a plain hash aggregate with one shuffle.
    """

    def __init__(self, column: str, tags: Sequence[str]):
        self._bits = {tag: 1 << index for index, tag in enumerate(tags)}
        bit = F.coalesce(
            *(F.when(F.col(column) == tag, bit) for tag, bit in self._bits.items())
        )
        self._present = F.bit_or(bit)

    def count(self) -> Column:
        """Return the number of distinct tags present."""
        return F.bit_count(self._present).cast("bigint")

    def joined(self, separator: str) -> Column:
        """Concatenate the tags present, in the order passed to the constructor."""
        tags = (
            F.when(self._present.bitwiseAND(bit) != 0, tag)
            for tag, bit in self._bits.items()
        )
        return F.concat_ws(separator, *tags)
