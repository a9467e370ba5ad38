"""A table of bits that tells which numbers may be in a set, of the same size for any set.

It lets tasks pass over rows that a join would drop anyway, before they are shuffled. Numbers
that share a bit let a few rows too many through; none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_BITS = 1 << 27
# Bits of one row while the table is built.
_ROW_BITS = 1 << 15


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows: dict[int, np.ndarray] = {}
    for batch in batches:
        if batch.empty:
            continue
        slots = np.sort(batch["slot"].to_numpy())
        starts = np.flatnonzero(np.diff(slots // _ROW_BITS, prepend=-1))
        for part in np.split(slots, starts[1:]):
            bits = np.zeros(_ROW_BITS, dtype=bool)
            bits[part % _ROW_BITS] = True
            rows.setdefault(int(part[0]) // _ROW_BITS, np.zeros(_ROW_BITS // 8, dtype=np.uint8))[:] |= np.packbits(bits, bitorder="little")
    if rows:
        yield pd.DataFrame({"row": list(rows), "bits": [bits.tobytes() for bits in rows.values()]})


def bit_table(numbers: DataFrame, column: str) -> Broadcast:
    """The table of a long column, sent to every worker. Its TABLE_BITS bits are all that the driver holds."""
    slot = F.col(column).bitwiseAND(F.lit(TABLE_BITS - 1)).alias("slot")
    dealt = numbers.select(slot).repartition(F.expr(f"slot DIV {_ROW_BITS}"))
    table = np.zeros((TABLE_BITS // _ROW_BITS, _ROW_BITS // 8), dtype=np.uint8)
    for row in dealt.mapInPandas(_rows, "row int, bits binary").toLocalIterator():
        table[row["row"]] |= np.frombuffer(row["bits"], dtype=np.uint8)
    return numbers.sparkSession.sparkContext.broadcast(table.reshape(-1))


def holds(table: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Which of some 64-bit numbers may be in the set."""
    slot = numbers.view(np.uint64) & np.uint64(TABLE_BITS - 1)
    return table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1
