"""Exact sums of double amounts, kept as mergeable parts.

A sum is carried as seven additive parts so that it can be accumulated by
windows and aggregates, merged by addition and (for counts and decimals)
subtracted exactly:

- ``n``: number of values,
- ``dec``: sum of the finite values, of each its first twelve decimals,
- ``low``: sum of their decimals 13 to 24, as amounts have after a currency conversion,
- ``xtra``: double sum of the remaining finite values (1e26 and more, or
  with digits beyond the 24th decimal),
- ``nan``, ``pinf``, ``ninf``: counts of NaN, +Infinity and -Infinity.

``finish_sum`` turns the parts into the IEEE result: NaN when a NaN is present
or both infinities are, otherwise the infinity present, otherwise the exact
decimal sum rounded once to double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

EXACT_TYPE = DecimalType(38, 12)
# Amounts that fit are summed as decimals; their sums then leave room in EXACT_TYPE.
AMOUNT_TYPE = DecimalType(32, 12)
# Spark keeps all twelve decimals of a sum or difference of two of these.
TERM_TYPE = DecimalType(37, 12)
# A sum that fits is divided as a decimal, so that the mean is rounded once.
DIVIDED_TYPE = DecimalType(27, 12)
# Holds the thirteenth to the 24th decimal; two of these can be added or subtracted without loss.
LOW_TYPE = DecimalType(37, 24)
PARTS = ("n", "dec", "low", "xtra", "nan", "pinf", "ninf")
TERM_TYPES = {"dec": TERM_TYPE, "low": LOW_TYPE}


def zero_dec() -> Column:
    """A decimal zero of the exact-sum type."""
    return F.lit(0).cast(EXACT_TYPE)


def amount_parts(amount: Column, weight: Column | None = None) -> dict[str, Column]:
    """Per-row parts of ``amount``; a false ``weight`` makes all parts zero."""
    dec = amount.try_cast(AMOUNT_TYPE).cast(EXACT_TYPE)
    finite = ~F.isnan(amount) & (F.abs(amount) != F.lit(float("inf")))
    # Most amounts have few decimals and are told apart without a conversion.
    short = _plain(amount) | (dec.isNotNull() & (dec.cast("double") == amount))
    whole = F.when(~short, amount.try_cast(LOW_TYPE))
    long = whole.isNotNull() & (whole.cast("double") == amount)
    parts = {
        "n": F.lit(1).cast("long"),
        "dec": F.when(short | long, dec).otherwise(zero_dec()),
        "low": F.when(long, (whole - dec.cast(LOW_TYPE)).cast(LOW_TYPE)).otherwise(zero_part("low")),
        "xtra": F.when(finite & ~short & ~F.coalesce(long, F.lit(False)), amount).otherwise(F.lit(0.0)),
        "nan": F.isnan(amount).cast("long"),
        "pinf": (amount == F.lit(float("inf"))).cast("long"),
        "ninf": (amount == F.lit(float("-inf"))).cast("long"),
    }
    if weight is not None:
        parts = {k: F.when(weight, v).otherwise(zero_part(k)) for k, v in parts.items()}
    return parts


def _plain(amount: Column) -> Column:
    """True for amounts of up to four decimals."""
    return (F.abs(amount) < 1e11) & (F.rint(amount * 10_000) / 10_000 == amount)


def occurring_parts(amount: Column) -> dict[str, Column]:
    """Aggregates: whether any amount has something in a part that most amounts leave at zero."""
    parts = amount_parts(amount)
    return {p: F.max(F.when(_plain(amount), F.lit(False)).otherwise(parts[p] != zero_part(p)))
            for p in PARTS if p not in ("n", "dec")}


def zero_part(name: str) -> Column:
    """The neutral value of one part."""
    if name == "dec":
        return zero_dec()
    if name == "low":
        return F.lit(0).cast(LOW_TYPE)
    if name == "xtra":
        return F.lit(0.0)
    return F.lit(0).cast("long")


def _finite_sum(dec: Column, low: Column, xtra: Column) -> Column:
    """The finite parts as one double, rounded once while their sum is below 1e13."""
    both = (dec.try_cast(LOW_TYPE) + low.try_cast(LOW_TYPE)).cast("double")
    return F.when(low == 0, dec.cast("double")).otherwise(
        F.coalesce(both, dec.cast("double") + low.cast("double"))) + xtra


def finish_sum(prefix: str = "") -> Column:
    """IEEE double sum from part columns named ``{prefix}{part}``."""
    c = {p: F.col(f"{prefix}{p}") for p in PARTS}
    return (F.when((c["nan"] > 0) | ((c["pinf"] > 0) & (c["ninf"] > 0)), F.lit(float("nan")))
            .when(c["pinf"] > 0, F.lit(float("inf")))
            .when(c["ninf"] > 0, F.lit(float("-inf")))
            .otherwise(_finite_sum(c["dec"], c["low"], c["xtra"])))


def finish_mean(prefix: str = "") -> Column:
    """Mean from parts, 0.0 when empty; the exact quotient rounded once while the sum fits ``DIVIDED_TYPE``."""
    c = {p: F.col(f"{prefix}{p}") for p in PARTS}
    n, count = c["n"], c["n"].try_cast(DecimalType(10, 0))
    decimal = ((c["nan"] + c["pinf"] + c["ninf"]) == 0) & (c["xtra"] == 0) & count.isNotNull()
    short = (c["dec"].try_cast(DIVIDED_TYPE) / count).cast("double")
    long = ((c["dec"].try_cast(LOW_TYPE) + c["low"].try_cast(LOW_TYPE)) / count).cast("double")
    return (F.when(n == 0, F.lit(0.0))
            .when(decimal, F.coalesce(F.when(c["low"] == 0, short).otherwise(long), finish_sum(prefix) / n))
            .otherwise(finish_sum(prefix) / n))


def sum_parts(prefix: str = "", out_prefix: str | None = None) -> list[Column]:
    """Aggregate expressions adding up part columns named ``{prefix}{part}``."""
    out = prefix if out_prefix is None else out_prefix
    return [F.sum(F.col(f"{prefix}{p}")).alias(f"{out}{p}") for p in PARTS]


def exact_sum(amount: Column) -> Column:
    """Aggregate: exact sum of ``amount`` rounded to double, IEEE for NaN and infinities."""
    p = amount_parts(amount)
    dec = F.coalesce(F.sum(p["dec"]), zero_dec())
    low = F.coalesce(F.sum(p["low"]), zero_part("low"))
    xtra = F.coalesce(F.sum(p["xtra"]), F.lit(0.0))
    nan, pinf, ninf = (F.coalesce(F.sum(p[k]), F.lit(0)) for k in ("nan", "pinf", "ninf"))
    return (F.when((nan > 0) | ((pinf > 0) & (ninf > 0)), F.lit(float("nan")))
            .when(pinf > 0, F.lit(float("inf")))
            .when(ninf > 0, F.lit(float("-inf")))
            .otherwise(_finite_sum(dec, low, xtra)))


def exact_finite_sum(amount: Column) -> Column:
    """Aggregate: exact sum of the finite values of ``amount``; 0.0 when there are none."""
    finite = ~F.isnan(amount) & (F.abs(amount) != F.lit(float("inf")))
    return exact_sum(F.when(finite, amount).otherwise(F.lit(0.0)))
