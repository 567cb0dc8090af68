"""Numeric expressions: exact means, durations, roundings, unit conversions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def exact_mean(col: str | Column) -> Column:
    """Aggregate: exact sum of the non-NULL values divided by their count, as a
    double; NULL when there are none.  Summing decimals exactly before the one
    division avoids ``avg``'s six-place decimal truncation."""
    c = _c(col)
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def epoch_micros(col: str | Column) -> Column:
    """Microseconds of a zone-free timestamp since 1970-01-01 00:00:00, from
    its calendar fields (days, hours, minutes, seconds), so no session time
    zone is involved, not even for a wall time that a zone skips."""
    c = _c(col)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), c)
    return (days * F.lit(86_400_000_000) + F.hour(c).cast("bigint") * F.lit(3_600_000_000)
            + F.minute(c).cast("bigint") * F.lit(60_000_000) + (seconds * F.lit(1_000_000)).cast("bigint"))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero
    (negative when end is earlier).  Zone-free times are subtracted as wall
    clock times, so the session time zone and its clock changes play no
    part."""
    micros = epoch_micros(end) - epoch_micros(start)
    return F.when(micros >= 0, F.floor(micros / 60_000_000)).otherwise(
        -F.floor(-micros / 60_000_000)).cast("bigint")


def positive_mod(col: str | Column, divisor: int) -> Column:
    """Remainder always in ``0 .. divisor - 1`` (``-10 mod 60`` is 50)."""
    return F.pmod(_c(col), F.lit(divisor))


def round_half_even(col: str | Column, places: int, printed_scale: int = 1) -> Column:
    """Round a double the way its printed decimal form would round, ties to
    even: the value is first taken as a decimal of ``printed_scale`` places."""
    as_decimal = _c(col).cast(f"decimal(20,{printed_scale})")
    return F.bround(as_decimal, places).cast(f"decimal(10,{places})")


def celsius_to_fahrenheit(col: str | Column) -> Column:
    return _c(col) * 9.0 / 5.0 + 32.0


def fahrenheit_to_celsius(col: str | Column) -> Column:
    return (_c(col) - 32.0) * 5.0 / 9.0


def degrees_to_radians(col: str | Column) -> Column:
    return _c(col) * F.lit(math.pi) / F.lit(180.0)


def simple_interest(principal: str | Column, rate: float, years: float) -> Column:
    return _c(principal).cast("double") * F.lit(rate) * F.lit(years)


def compound_interest(principal: str | Column, rate: float, years: float, periods: int) -> Column:
    p = _c(principal).cast("double")
    growth = F.pow(F.lit(1.0 + rate / periods), F.lit(float(periods * years)))
    return p * growth - p


def radians_to_degrees(col: str | Column) -> Column:
    return _c(col) * F.lit(180.0) / F.lit(math.pi)


CONVERSIONS = {
    "c_to_f": celsius_to_fahrenheit,
    "f_to_c": fahrenheit_to_celsius,
    "deg_to_rad": degrees_to_radians,
    "rad_to_deg": radians_to_degrees,
}


def convert_units(col: str | Column, conversion: str) -> Column:
    """Apply one of ``CONVERSIONS``: Celsius and Fahrenheit both ways,
    degrees and radians both ways."""
    if conversion not in CONVERSIONS:
        raise ValueError(f"unknown conversion {conversion!r}")
    return CONVERSIONS[conversion](col)


def accrue_interest(principal: str | Column, rate: float, years: float, periods: int | None = None) -> Column:
    """Simple interest when ``periods`` is None, else compound interest with
    ``periods`` compoundings a year (the rate is a fraction)."""
    if periods is None:
        return simple_interest(principal, rate, years)
    return compound_interest(principal, rate, years, periods)
