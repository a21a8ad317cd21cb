"""Pack tokenized documents into training sequences of a fixed length, wasting few places.

Which lengths share a sequence is planned on a histogram: with at most ``capacity``
different lengths, the plan's size doesn't depend on the number of documents. Large pieces
are ranked by length, cut into groups of equally many pieces and rounded up to the longest
of their group, which leaves few sizes to combine. The real pieces then take the rounded
places, and the remaining room goes to small pieces by best fit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.storage import id_and_text, stored
from basketry.llm.token_ids import default_tokenizer, text_ids, word_encoder
from basketry.llm.words import packed, portions

CAPACITY = 2048
GROUPS = 384
# Pieces up to this part of a sequence are small: they fill what the others leave.
SMALL_PART = 3
PIECES_PER_TASK = 200_000
# Ids take several times the room of their text while they are put together.
BATCH_BYTES = 6 << 20


def encode_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY,
                  end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of at most ``capacity`` ids.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the ids before it), ``length`` and
    ``ids`` (little-endian unsigned 32-bit numbers). A null or empty text is ``end_id`` alone.
    """
    path = tokenizer or default_tokenizer()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, most_bytes=BATCH_BYTES):
            ids, bounds = text_ids(batch.column("text"), word_encoder(path))
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            sizes = np.diff(bounds) + 1
            pieces = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            starts = (np.cumsum(sizes) - sizes)[doc] + piece * capacity
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(piece.astype(np.int32)),
                 pa.array(piece * capacity),
                 pa.array(np.minimum(capacity, sizes[doc] - piece * capacity)),
                 packed(ids, np.append(starts, len(ids)))],
                names=["doc_id", "piece", "start", "length", "ids"])

    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        encode, f"doc_id {kind}, piece int, start long, length long, ids binary")


@dataclass(frozen=True)
class Run:
    """``copies`` sequences that each hold pieces of these lengths."""

    lengths: tuple[int, ...]
    copies: int


def equal_groups(counts: dict[int, int], groups: int) -> list[list[tuple[int, int]]]:
    """Lengths with their counts, longest first, in groups of equally many pieces."""
    share = -(-sum(counts.values()) // groups)
    out: list[list[tuple[int, int]]] = []
    room = 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not room:
                out.append([])
                room = share
            taken = min(left, room)
            out[-1].append((length, taken))
            left, room = left - taken, room - taken
    return out


def fullest(sizes: list[int], left: list[int], first: int, capacity: int) -> dict[int, int]:
    """How many pieces of each size fill a sequence best when one of size ``first`` is in it."""
    room = capacity - sizes[first]
    last = np.full(room + 1, -1)  # the item that reached this fill first
    reached = np.zeros(room + 1, dtype=bool)
    reached[0] = True
    items = []
    for i, size in enumerate(sizes):
        free = left[i] - (i == first)
        for _ in range(min(free, room // size)):
            fresh = np.zeros_like(reached)
            fresh[size:] = reached[:-size]
            fresh &= ~reached
            last[fresh] = len(items)
            reached |= fresh
            items.append(i)
    used: dict[int, int] = defaultdict(int, {first: 1})
    fill = int(np.flatnonzero(reached)[-1])
    while fill:
        item = items[last[fill]]
        used[item] += 1
        fill -= sizes[item]
    return used


def combine_large(counts: dict[int, int], capacity: int, groups: int) -> list[Run]:
    """Combine large pieces by their groups' rounded sizes, then put the real lengths in."""
    members = equal_groups(counts, groups)
    sizes = [g[0][0] for g in members]
    left = [sum(n for _, n in g) for g in members]
    runs: list[Run] = []
    for first in range(len(sizes)):
        while left[first]:
            used = fullest(sizes, left, first, capacity)
            copies = min(left[i] // n for i, n in used.items())
            places = [i for i, n in used.items() for _ in range(n)]
            for i, n in used.items():
                left[i] -= copies * n
            runs += _real_lengths([_take(members[i], copies) for i in places])
    return runs


def _take(group: list[tuple[int, int]], copies: int) -> list[tuple[int, int]]:
    """Remove the ``copies`` longest pieces of a group."""
    taken = []
    while copies:
        length, n = group.pop(0)
        if n > copies:
            group.insert(0, (length, n - copies))
        taken.append((length, min(n, copies)))
        copies -= min(n, copies)
    return taken


def _real_lengths(places: list[list[tuple[int, int]]]) -> list[Run]:
    """Split equal combinations wherever the real length in one of their places changes."""
    ends = [np.cumsum([n for _, n in place]) for place in places]
    cuts = np.unique(np.concatenate(ends))
    picks = [np.searchsorted(e, cuts) for e in ends]
    return [Run(tuple(place[pick[i]][0] for place, pick in zip(places, picks, strict=True)), int(n))
            for i, n in enumerate(np.diff(cuts, prepend=0))]


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY,
                   groups: int = GROUPS) -> list[Run]:
    """Combinations of lengths, with their numbers, that hold every counted piece once."""
    small = capacity // SMALL_PART
    runs = [Run((capacity,), counts[capacity])] if counts.get(capacity) else []
    runs += combine_large({n: c for n, c in counts.items() if small < n < capacity}, capacity, groups)
    by_room: dict[int, list[Run]] = defaultdict(list)
    for run in runs:
        by_room[capacity - sum(run.lengths)].append(run)
    for length in sorted((n for n in counts if n <= small), reverse=True):
        left = counts[length]
        while left:
            room = min((r for r in by_room if r >= length and by_room[r]), default=None)
            run = by_room[room].pop() if room is not None else Run((), -(-left // (capacity // length)))
            room = capacity if room is None else room
            # As many of this length as fit go into each of these sequences.
            each = min(room // length, left)
            copies = min(run.copies, left // each)
            left -= copies * each
            by_room[room - each * length].append(Run(run.lengths + (length,) * each, copies))
            if run.copies > copies and run.lengths:
                by_room[room].append(Run(run.lengths, run.copies - copies))
    return [run for runs in by_room.values() for run in runs]


def ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0 in ``rank``.

    A length that very many pieces share is numbered in parts by hash, and each part starts
    where the one before it ends.
    """
    parts = pieces.count() // PIECES_PER_TASK + 1
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
               .select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    return (dealt.withColumn("place", F.row_number().over(within) - 1)
            .join(offsets, ["length", "part"])
            .withColumn("rank", F.col("before") + F.col("place"))
            .drop("part", "place", "before"))


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY, groups: int = GROUPS) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` in that sequence.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` and should be a stored table, as it
    is read several times. Sequences are filled from offset 0 without gaps.
    """
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    # For each length, intervals of ranks go to one place of one run of sequences.
    used: dict[int, int] = defaultdict(int)
    intervals, sequence = [], 0
    for run in plan_sequences(counts, capacity, groups):
        offset = 0
        for length in run.lengths:
            intervals.append((length, used[length], sequence, offset))
            used[length] += run.copies
            offset += length
        sequence += run.copies
    plan = np.array(sorted(intervals), dtype=np.int64).reshape(-1, 4)
    keys = (plan[:, 0] << 48) + plan[:, 1]

    @F.pandas_udf("struct<sequence_id:long,offset:long>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy() << 48) + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": plan[at, 2] + rank.to_numpy() - plan[at, 1],
                             "offset": plan[at, 3]})

    return (ranked(pieces).withColumn("at", place("length", "rank"))
            .select(*pieces.columns, "at.sequence_id", "at.offset"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY,
                   id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Where every piece of every document goes, and on request the filled sequences themselves.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``. ``with_ids`` adds each piece's ``ids`` and puts the pieces of a sequence next to
    each other in their order, so that their ids in a row are the sequence. Documents longer than ``capacity`` are cut, others stay whole. Null and empty
    texts hold only the end id. Repeated rows are packed as often as they occur; an empty
    table gives no rows. Other columns are dropped.
    """
    pieces = encode_pieces(docs, tokenizer, capacity, id_col=id_col, text_col=text_col)
    columns = ["doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")]
    if not with_ids:
        return place_pieces(stored(pieces.select(columns), "pieces"), capacity)
    # Places are found without the ids, as all pieces of one length are put in order together.
    # Repeated rows have equal doc_id and piece, so the ids are joined back by row.
    rows = stored(pieces.select(*columns, "ids", F.monotonically_increasing_id().alias("row")), "pieces")
    placed = place_pieces(rows.drop("ids"), capacity)
    return (placed.join(rows.select("row", "ids"), "row")
            .select("doc_id", "piece", "start", "length", "ids_crc32", "ids", "sequence_id", "offset")
            .repartition("sequence_id").sortWithinPartitions("sequence_id", "offset"))


def build_sequences(pieces: DataFrame, placed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``doc_ids`` and ``ids`` in order.

    ``pieces`` holds the ids, ``placed`` the places; doc_id and piece must be unique. A
    sequence has at most its capacity of ids, which bounds each group.
    """
    part = F.struct("offset", "doc_id", "ids")
    return (pieces.select("doc_id", "piece", "ids")
            .join(placed.select("doc_id", "piece", "sequence_id", "offset"), ["doc_id", "piece"])
            .groupBy("sequence_id").agg(F.sort_array(F.collect_list(part)).alias("parts"))
            .select("sequence_id", F.col("parts.doc_id").alias("doc_ids"),
                    F.aggregate("parts.ids", F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids")))
