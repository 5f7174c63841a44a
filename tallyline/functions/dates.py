"""Report dates: strict ISO parsing and formatting.

A report date parses only when its text is exactly ``yyyy-MM-dd`` and names a
real calendar day.  The pattern check keeps out what a date cast would
otherwise accept (surrounding spaces and line breaks, single-digit parts, a time
part), and ``try_cast`` turns impossible days such as 2021-02-30 into null
instead of an error, whatever the session's ANSI setting.  The cast is Spark's
own strict parser, so the session's time-parser policy plays no part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four digits, dash, two digits, dash, two digits; "$" would allow a final line break.
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_DATE_FORMAT = "yyyy-MM-dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(text: Column | str) -> Column:
    """DATE from ``yyyy-MM-dd`` text; null for anything else."""
    text = _col(text)
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def iso_date_text(date: Column | str) -> Column:
    """ISO text (zero-padded) of a DATE; null stays null."""
    return F.date_format(_col(date), ISO_DATE_FORMAT)
