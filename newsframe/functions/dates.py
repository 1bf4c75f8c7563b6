"""Date parsing for free-text publication dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsframe.functions.text import strip_ws

# Formats tried in order; the first that reads the whole string wins.
DATE_FORMATS = ("MMMM d, yyyy", "d-MMM-yy", "MMM d, yyyy", "yyyy-MM-dd")


def parse_date(col: Column, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Parse a free-text date; unreadable, impossible or null values give null.

    Surrounding white space is removed first.  Month names are English and
    matched case-insensitively.  Two-digit years 69-99 mean 1969-1999 and
    00-68 mean 2000-2068.
    """
    text = strip_ws(col)
    attempts = []
    for fmt in formats:
        parsed = F.try_to_date(text, fmt)
        if "yyyy" not in fmt and "yy" in fmt:
            parsed = F.when(F.year(parsed) >= 2069, F.add_months(parsed, -1200)).otherwise(parsed)
        attempts.append(parsed)
    return F.coalesce(*attempts)
