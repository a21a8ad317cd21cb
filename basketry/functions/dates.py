"""Reading dates typed by people."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted forms after the time of day is cut off: year first, then day first with
# '/', '-' or '.' between the parts. Strict calendars reject 2023-02-29 and 31/02/2024.
DATE_FORMATS = ("yyyy-M-d", "d/M/yyyy", "d-M-yyyy", "d.M.yyyy")


def parse_typed_date(text: Column, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Turn free-typed date text into a date, NULL where it cannot be read.

    Trims the text, keeps the part before the first space or 'T', then tries each format
    in turn. Years must have four digits and be at least 1; impossible days give NULL.
    """
    day_part = F.regexp_extract(F.trim(text), r"^([^ T]*)", 1)
    parsed = F.coalesce(*[F.try_to_date(day_part, fmt) for fmt in formats])
    return F.when(F.year(parsed) >= 1, parsed)


def month_label(date: Column) -> Column:
    """'yyyy-MM' text of a date."""
    return F.date_format(date, "yyyy-MM")
