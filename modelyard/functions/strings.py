"""Column expressions for the string checks every cleaning job shares.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exact strings that mean "no value" in the exported records (besides NULL).
# The test is case-sensitive and does not trim: "NULL", " " and "none" are values.
MISSING_MARKERS = ("", "null")

# One or more ASCII digits and nothing else.  \A and \z anchor the whole string:
# "$" would also accept a trailing newline.
ASCII_DIGITS = r"\A[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """True for NULL, '' and 'null'; never NULL itself."""
    c = _col(c)
    return F.coalesce(c.isin(*MISSING_MARKERS), F.lit(True))


def null_if_missing(c) -> Column:
    """The value, or NULL when :func:`is_missing` holds."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def is_ascii_digits(c) -> Column:
    """True when the text is one or more ASCII digits; NULL gives False."""
    return F.coalesce(_col(c).rlike(ASCII_DIGITS), F.lit(False))


def failing_columns(checks: dict[str, Column]) -> Column:
    """Array of the names whose check is False, in the order given."""
    return F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in checks.items()]))


def split_part(c, index: int) -> Column:
    """The ``index``-th (1-based) '/'-separated part of a path; the last part keeps any '/'."""
    c = _col(c)
    if index == 3:
        return F.regexp_extract(c, r"\A[^/]*/[^/]*/(.*)\z", 1)
    return F.split_part(c, F.lit("/"), F.lit(index))
