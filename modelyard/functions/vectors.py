"""Dense vector arithmetic on ARRAY<DOUBLE> columns with built-in higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_doubles(c) -> Column:
    return F.transform(_col(c), lambda x: x.cast("double"))


def dot(a, b) -> Column:
    products = F.zip_with(_col(a), _col(b), lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def sum_of_squares(a) -> Column:
    return F.aggregate(_col(a), F.lit(0.0), lambda acc, x: acc + x * x)


def norm(a) -> Column:
    return F.sqrt(sum_of_squares(a))


def squared_distance(a, b) -> Column:
    diffs = F.zip_with(_col(a), _col(b), lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)


def is_usable_vector(c, dim: int) -> Column:
    """Not null, exactly ``dim`` elements, none of them null or NaN."""
    c = _col(c)
    return (c.isNotNull() & (F.size(c) == dim)
            & F.coalesce(F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x)), F.lit(False)))
