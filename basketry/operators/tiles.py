"""Exact global tiles (``NTILE``) without sorting every row.

``ntile(k) OVER (ORDER BY key)`` needs each row's global position, and Spark evaluates a
window without ``PARTITION BY`` in a single partition. But only the k - 1 rows at which tiles
end matter: any other row's tile follows from comparing its key with theirs. A histogram of
the values says in which bins they lie, and only the rows of these bins are put in order.

Where positions are needed, rows are dealt into ranges of the sort key and sorted within them,
as Spark does for a global sort. A row's position is then its place in its range plus the number
of rows in all lower ranges. Because the key includes a unique tie-break, even a value shared by
most rows is spread over many ranges.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import run_dir

# monotonically_increasing_id() holds the partition above these bits and the row below.
ROW_BITS = 33
# Bins of a histogram for every factor of e between two numbers.
LEVELS = 500


def sort_key(*parts: tuple[Column, bool, bool]) -> Column:
    """A struct whose natural order is the requested sort order.

    Each part is (column, ascending, nulls_first). A leading flag per part places NULLs,
    so two keys never differ only by a NULL field.
    """
    fields = []
    for i, (col, ascending, nulls_first) in enumerate(parts):
        flag = col.isNotNull() if nulls_first else col.isNull()
        fields.append(flag.alias(f"n{i}"))
        fields.append((col if ascending else -col).alias(f"v{i}"))
    return F.struct(*fields)


def _ends(n: int, k: int) -> list[int]:
    """Positions of the last row of all tiles but the last: the first n mod k tiles hold one row
    more than the others, as ``NTILE`` does."""
    return [tile * (n // k) + min(tile, n % k) for tile in range(1, k)]


def _level(key: Column) -> Column:
    """A bin of the key's leading number: bins follow its order and are at most 1/500 wide, so
    even the largest numbers have no more than some ten thousand of them."""
    size = F.floor(F.log1p(F.abs(key["v0"].cast("double"))) * LEVELS)
    return F.when(key["v0"] < 0, -size).otherwise(size)


def with_position(df: DataFrame, key: Column, ranges: int | None = None) -> DataFrame:
    """Add ``_position``, each row's place (from 1) in the order of ``key``, and ``_total``,
    the number of rows.

    The sorted rows are written to the shared folder, which fixes their numbers even if a
    task has to be repeated. ``ranges`` sets how many ranges there are; by default Spark
    chooses by size.
    """
    keyed = df.withColumn("_key", key)
    dealt = keyed.repartitionByRange(ranges, "_key") if ranges else keyed.repartitionByRange("_key")
    numbered = (dealt.sortWithinPartitions("_key").drop("_key")
                .withColumn("_id", F.monotonically_increasing_id()))
    path = run_dir(df.sparkSession, "tiles")
    numbered.write.parquet(path)
    rows = (df.sparkSession.read.schema(numbered.schema).parquet(path)
            .withColumn("_range", F.shiftright("_id", ROW_BITS)))
    # One row per range, so these windows and the broadcast stay small at any data size.
    lower = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
               .select("_range", F.coalesce(F.sum("_rows").over(lower), F.lit(0)).alias("_before"),
                       F.sum("_rows").over(Window.partitionBy()).alias("_total")))
    place = F.col("_id").bitwiseAND(F.lit((1 << ROW_BITS) - 1)) + 1
    return (rows.join(F.broadcast(offsets), "_range")
            .withColumn("_position", F.col("_before") + place).drop("_range", "_id", "_before"))


def add_ntiles(df: DataFrame, keys: dict[str, Column], k: int,
               ranges: int | None = None) -> DataFrame:
    """Add one column per entry of ``keys``: ``ntile(k)`` over the whole frame ordered by that key.

    Keys come from :func:`sort_key`, lead with a number and are unique per row (include a
    tie-break). The frame is written to the shared folder, as it is read several times.
    """
    path = run_dir(df.sparkSession, "tiles")
    df.write.parquet(path)
    rows = df.sparkSession.read.schema(df.schema).parquet(path)
    marks = rows.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("score"), key["n0"].alias("flag"), _level(key).alias("level"), key.alias("key"))
        for i, key in enumerate(keys.values())])).alias("mark")).select("mark.*")
    bins = sorted(marks.groupBy("score", "flag", "level").count().collect(),
                  key=lambda b: (b["score"], b["flag"], b["level"] or 0))

    # Which bins hold the last row of a tile, and that row's position among the rows of such bins.
    chosen, last_rows, placed = [], {}, 0
    for score in range(len(keys)):
        own = [b for b in bins if b["score"] == score]
        ends, below = _ends(sum(b["count"] for b in own), k), 0
        for b in own:
            inside = [(tile, end - below) for tile, end in enumerate(ends) if below < end <= below + b["count"]]
            if inside:
                last_rows |= {(score, tile): placed + rank for tile, rank in inside}
                chosen.append((F.col("score") == score) & (F.col("flag") == b["flag"])
                              & F.col("level").eqNullSafe(F.lit(b["level"])))
                placed += b["count"]
            below += b["count"]
    found = {}
    if chosen:
        near = marks.where(reduce(Column.__or__, chosen)).select("score", "key")
        found = {r["_position"]: r["key"] for r in with_position(near, F.struct("score", "key"), ranges)
                 .where(F.col("_position").isin(list(last_rows.values()))).collect()}

    for score, (name, key) in enumerate(keys.items()):
        types = [f.dataType for f in rows.select(key.alias("key")).schema["key"].dataType]
        tile = F.lit(1)
        for end in range(k - 1):  # a tile that no row reaches ends before the first one
            at = found.get(last_rows.get((score, end)))
            tile += F.lit(1) if at is None else (key > F.struct(*[
                F.lit(v).cast(t).alias(f) for f, v, t in zip(at.__fields__, at, types, strict=True)])).cast("int")
        rows = rows.withColumn(name, tile)
    return rows
