"""Looking up counts of very many keys from where the texts lie.

A few keys make up most of any text. Those go to every task, so that only the
rare ones travel, none of which is common enough to crowd a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def frequent(table: DataFrame, count: str, most: int) -> Column:
    """Condition that holds for the keys with the highest counts, for ``most``
    of them or fewer. ``table`` has one row per key and counts of at least 1."""
    level = F.floor(F.log2(count) * 8)
    # A few hundred levels cover all 64-bit counts.
    sizes = sorted(((r["level"], r["count"]) for r in table.groupBy(level.alias("level")).count().collect()), reverse=True)
    least, held = 1 << 30, 0
    for at, size in sizes:
        held += size
        if held > most:
            break
        least = at
    return level >= least
