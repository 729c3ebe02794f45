"""A join for keys that many rows share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks among which the rows of one key are spread.
PARTS = 8


def spread_join(rows: DataFrame, found: DataFrame, keys: list[str], by: str) -> DataFrame:
    """Left join in which the rows of one key go to several tasks, dealt out by the column ``by``.

    ``found`` has at most one row for each key; every task gets its own copy.
    """
    part = "spread_part"
    dealt = rows.withColumn(part, F.pmod(F.xxhash64(by), F.lit(PARTS)).cast("int"))
    copies = found.withColumn(part, F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return dealt.join(copies, [*keys, part], "left").drop(part)
