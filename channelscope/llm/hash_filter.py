"""A compact test of which hashes may belong to a large set, small enough for every task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SECTIONS = 8  # the first bits of a hash; their sections are filled apart


class HashFilter:
    """One bit for every value of the first `bits` bits of a 64-bit hash, set where the set has such a hash."""

    def __init__(self, hashes: DataFrame, max_bits: int = 29):
        """hashes has the column value.  Bits grow with its rows up to 2 ** max_bits (64 MB); beyond that the test lets more through."""
        self.bits = min(max(hashes.count().bit_length() + 4, 2 * SECTIONS), max_bits)
        shift = self.bits - SECTIONS

        def fill(table: pa.Table) -> pa.Table:
            held = np.zeros(1 << shift, bool)
            held[self.slots(table["value"].to_numpy()) & ((1 << shift) - 1)] = True
            return pa.table([table["section"][:1], pa.array([np.packbits(held).tobytes()])], ["section", "held"])

        parts = (hashes.select("value", F.shiftrightunsigned("value", 64 - SECTIONS).cast("int").alias("section"))
                 .groupBy("section").applyInArrow(fill, "section int, held binary").toArrow())
        self.held = np.zeros((1 << SECTIONS, 1 << shift >> 3), np.uint8)
        for section, held in zip(parts["section"].to_pylist(), parts["held"]):
            self.held[section] = np.frombuffer(held.as_buffer(), np.uint8)
        self.held = self.held.ravel()

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes.view(np.uint64) >> np.uint64(64 - self.bits)).astype(np.int64)

    def maybe(self, hashes: np.ndarray) -> np.ndarray:
        """False for hashes that are surely not in the set."""
        slots = self.slots(hashes)
        return (self.held[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1).astype(bool)


def likely_matches(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """All rows whose key is in keys, and few others, so that a join of both moves little more than it needs.

    keys is read twice, so it should be a written table.  Rows with a null key go.
    """
    shared = rows.sparkSession.sparkContext.broadcast(HashFilter(keys.select(F.xxhash64("key").alias("value"))))

    @F.arrow_udf("boolean")
    def maybe(hashes: pa.Array) -> pa.Array:
        return pa.array(shared.value.maybe(hashes.to_numpy()))

    return rows.filter(F.col("key").isNotNull() & maybe(F.xxhash64("key")))
