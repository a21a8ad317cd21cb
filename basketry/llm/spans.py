"""Digest lists of found spans into columns that can be compared across runs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def joined_spans(spans: Column, kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of the spans of ``kinds``, by start and then in the order of ``kinds``."""
    order = F.array(*[F.lit(k) for k in kinds])
    placed = F.transform(
        F.filter(spans, lambda s: F.array_contains(order, s["kind"])),
        lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"),
                           s["end"].alias("end"), s["kind"].alias("kind")))
    return F.array_join(F.transform(F.sort_array(placed), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def kind_count(spans: Column, kind: str) -> Column:
    """How many spans are of ``kind``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
