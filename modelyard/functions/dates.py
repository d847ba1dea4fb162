"""Strict parsing of the film release dates (``d-MMM-yyyy``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations accepted in release dates, exactly this case.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

RELEASE_DATE_PATTERN = r"\A[0-9]{1,2}-(" + "|".join(MONTH_ABBREVIATIONS) + r")-[0-9]{4}\z"


def parse_release_date(c) -> Column:
    """DATE for a whole-string match of ``d-MMM-yyyy`` that is a real calendar day, else NULL.

    The regular expression fixes the shape and the month's case; the day, month
    and year are then assembled with ``try_make_timestamp`` semantics so that
    ``31-Feb-1996`` or ``00-Jan-2001`` become NULL instead of failing the job.
    """
    c = F.col(c) if isinstance(c, str) else c
    ok = F.coalesce(c.rlike(RELEASE_DATE_PATTERN), F.lit(False))
    day = F.split_part(c, F.lit("-"), F.lit(1)).try_cast("int")
    month_name = F.split_part(c, F.lit("-"), F.lit(2))
    year = F.split_part(c, F.lit("-"), F.lit(3)).try_cast("int")
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), month_name).cast("int")
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))
