"""Column-level helpers built only from Spark's native expressions.

They keep arithmetic inside whole-stage code generation: no Python runs per
row.  Divisions use ``try_divide`` so a zero denominator gives NULL under ANSI
mode instead of failing the job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(a, b) -> Column:
    """a / b, NULL when b is 0 or either side is NULL."""
    return F.try_divide(col(a), col(b))


def try_cast(c, dtype: str) -> Column:
    """Cast that gives NULL instead of failing on malformed input."""
    return col(c).try_cast(dtype)


# A decimal number as pages and feeds write it, with an optional exponent.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse_number(c) -> Column:
    """Text with thousands separators to a finite double; junk, '' and 'N/A' give NULL.

    A cast alone would read ``NaN``, ``Infinity`` and the ``d`` of ``1d`` as numbers.
    """
    cleaned = F.trim(F.regexp_replace(col(c), ",", ""))
    value = try_cast(cleaned, "double")
    return F.when(cleaned.rlike(DECIMAL_TEXT) & (F.abs(value) < float("inf")), value)


def parse_integer(c) -> Column:
    cleaned = F.trim(F.regexp_replace(col(c), ",", ""))
    return try_cast(cleaned, "bigint")


def pad_ticker(c) -> Column:
    """Left-pad a stock code with zeros to six characters.

    ``lpad`` truncates longer input, so codes of six or more characters are
    kept as they are.
    """
    c = col(c)
    return F.when(F.length(c) < 6, F.lpad(c, 6, "0")).otherwise(c)


def fiscal_year_asof(as_of) -> Column:
    """Latest fiscal year whose annual statements are published at ``as_of``.

    Annual reports for year Y appear by the end of April of Y + 1, so January
    to April still use Y - 2.
    """
    d = col(as_of)
    return (F.year(d) - F.when(F.month(d) <= 4, 2).otherwise(1)).cast("int")


def flag(test) -> Column:
    """1 when the test holds, 0 when it fails or is NULL."""
    return F.coalesce(col(test).cast("int"), F.lit(0))


def strict_sum(cols) -> Column:
    """Row sum that is NULL when any part is NULL."""
    return reduce(lambda a, b: a + b, [col(c) for c in cols])


# Coefficients of Hart's (1968) double-precision rational approximation of
# the standard normal tail probability, as published by West (2005),
# "Better approximations to cumulative normal functions".
_HART_NUM = [0.0352624965998911, 0.700383064443688, 6.37396220353165,
             33.912866078383, 112.079291497871, 221.213596169931,
             220.206867912376]
_HART_DEN = [0.0883883476483184, 1.75566716318264, 16.064177579207,
             86.7807322029461, 296.564248779674, 637.333633378831,
             793.826512519948, 440.413735824752]


def _horner(x: Column, coefs) -> Column:
    acc = F.lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def normal_cdf(z) -> Column:
    """Standard normal distribution function, accurate to about 1e-14.

    Spark has no ``erf``; this rational approximation stays a native
    expression.
    """
    z = col(z)
    x = F.abs(z)
    expo = F.exp(-x * x / 2.0)
    near = expo * _horner(x, _HART_NUM) / _horner(x, _HART_DEN)
    cont = x + F.lit(0.65)
    for k in (4.0, 3.0, 2.0, 1.0):
        cont = x + F.lit(k) / cont
    far = expo / cont / 2.506628274631
    tail = (F.when(x > 37.0, F.lit(0.0))
            .when(x < 7.07106781186547, near)
            .otherwise(far))
    return F.when(z.isNull(), F.lit(None)).when(z > 0, 1.0 - tail).otherwise(tail)
