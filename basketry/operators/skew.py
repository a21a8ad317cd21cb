"""Joins in which one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more than one in so many rows is split; there can't be more such keys than this.
SHARES = 1000
# Smaller keys are never worth it.
LEAST_ROWS = 1000


def hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """``key`` and ``parts`` of the keys to split: at most SHARES rows, whatever the data."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows").alias("_all"))
    share = F.col("_all") / SHARES
    return (counts.where(F.col("_rows") > LEAST_ROWS).crossJoin(F.broadcast(total))
            .where(F.col("_rows") > share)
            .select(key, F.ceil(F.col("_rows") / F.greatest(share, F.lit(LEAST_ROWS / 10))).cast("int").alias("parts")))


def spread_join(rows: DataFrame, per_key: DataFrame, key: str, how: str = "inner",
                hot: DataFrame | None = None) -> DataFrame:
    """``rows`` joined ("inner" or "left") with ``per_key``, which has few rows for each key.

    Rows of a hot key are dealt into parts, and what ``per_key`` has for it is repeated for each
    part, so no task gets all of them. Rows without a key match nothing and are dealt out too.
    ``hot`` may give the hot keys where they are cheaper to find in another table.
    """
    # Never more than SHARES rows, so broadcasting them is safe at any scale.
    hot = F.broadcast(hot_keys(rows, key) if hot is None else hot)
    parts = F.when(F.col(key).isNull(), F.lit(SHARES)).otherwise(F.coalesce("parts", F.lit(1)))
    dealt = (rows.join(hot, key, "left")
             .withColumn("_part", F.pmod(F.monotonically_increasing_id(), parts).cast("int")).drop("parts"))
    repeated = (per_key.where(F.col(key).isNotNull()).join(hot, key, "left")
                .withColumn("_part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
                .drop("parts"))
    return dealt.join(repeated, [key, "_part"], how).drop("_part")
