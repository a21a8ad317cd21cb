"""Business vocabularies: order statuses, event types, star bands and RFM segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses of orders that count as real purchases for RFM and cohorts.
QUALIFYING_STATUSES = ("completed", "processing", "shipped")
COMPLETED = "completed"
RETURNED = "returned"

# Funnel stages in order: (stage label, event type), then the order stage.
FUNNEL_EVENT_STAGES = (("View", "view"), ("Wishlist", "wishlist"), ("Cart", "cart"),
                       ("Purchase", "purchase"))
COMPLETED_STAGE = "Completed Order"

# Star bands of a review rating, highest first: (lower bound, label); below the last
# bound, or NULL, is the lowest band.
RATING_BANDS = ((4.5, "5star (4.5-5.0)"), (4.0, "4star (4.0-4.4)"), (3.0, "3star (3.0-3.9)"))
LOWEST_BAND = "1-2star (<3.0)"

# RFM segment rules, first match wins: (segment, condition on r_score and f_score).
SEGMENT_RULES = (
    ("Champions", lambda r, f: (r >= 4) & (f >= 4)),
    ("Loyal Customers", lambda r, f: (r >= 3) & (f >= 3)),
    ("New Customers", lambda r, f: (r >= 4) & (f <= 2)),
    ("At Risk", lambda r, f: (r <= 2) & (f >= 4)),
    ("Lost", lambda r, f: (r <= 2) & (f <= 2)),
)
DEFAULT_SEGMENT = "Potential Loyalists"


def is_qualifying(status: Column, statuses: tuple[str, ...] = QUALIFYING_STATUSES) -> Column:
    """Status matches one of ``statuses`` exactly (case and spaces matter)."""
    return status.isin(*statuses)


def rating_band(rating: Column) -> Column:
    """Star band of a rating; NULL falls in the lowest band."""
    expr = None
    for bound, label in RATING_BANDS:
        cond = rating >= F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(LOWEST_BAND)


def rfm_segment(r_score: Column, f_score: Column) -> Column:
    """Segment label of a customer from recency and frequency scores."""
    expr = None
    for label, rule in SEGMENT_RULES:
        cond = rule(r_score, f_score)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(DEFAULT_SEGMENT)
