"""Shared column expressions: rounding, counts, alarms, bands and text.

Everything here is a built-in Spark expression, so plans stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ALARM_FLAGS = ("alarm_high_temp", "alarm_low_pressure", "alarm_high_pressure")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: str | Column, digits: int) -> Column:
    """Round a double half away from zero at ``digits`` decimals.

    Scales, rounds to a whole number and scales back, so the tie is decided
    on the scaled binary value (1.005 is 1.00499..., which gives 1.0). This
    keeps reports stable across engines; Spark's ``round(x, d)`` decides on
    the shortest decimal text instead.
    """
    scale = float(10 ** digits)
    return F.round(col(c) * F.lit(scale)) / F.lit(scale)


def round_to_long(c: str | Column) -> Column:
    """Round half away from zero to a whole number, as a long."""
    return F.round(col(c)).cast("long")


def mean(c: str | Column) -> Column:
    """Mean of a column, to nine decimals.

    Sums of doubles drift by less than that, so a mean that is a rounding tie
    (-19.785) stays one in whatever order its rows were added.
    """
    return F.round(F.avg(col(c)), 9)


def per_hour(count: str | Column) -> Column:
    """Minutes (one row is one minute) expressed in hours."""
    return col(count).cast("double") / F.lit(60.0)


def any_alarm() -> Column:
    """True when any of the three alarm flags is true (three-valued OR)."""
    a, b, c = (F.col(f) for f in ALARM_FLAGS)
    return a | b | c


def out_of_range(band: float = 2.0, target: str = "target_operation_temp",
                 temp: str = "temp_cabinet") -> Column:
    """Cabinet temperature strictly more than ``band`` degrees from target."""
    return F.abs(F.col(temp) - F.col(target)) > F.lit(band)


def meter_delta(meter: str = "energy_consumption_kwh") -> Column:
    """Rise of a cumulative meter over a group: max minus min."""
    return F.max(meter) - F.min(meter)


def share_pct(part: str | Column, whole: str | Column) -> Column:
    """``part`` x 100 / ``whole`` as a double; NULL for an empty whole."""
    return F.try_divide(col(part).cast("double") * F.lit(100.0), col(whole).cast("double"))


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den``, NULL when the divisor is zero or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def bands(value: str | Column, cuts: list[tuple[str, float, str]], otherwise: str) -> Column:
    """A searched CASE over ``(op, bound, label)`` tested in order.

    A NULL value matches no test and takes ``otherwise``.
    """
    v = col(value)
    ops = {"<": v.__lt__, "<=": v.__le__, ">": v.__gt__, ">=": v.__ge__}
    expr = None
    for op, bound, label in cuts:
        cond = ops[op](F.lit(bound))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise)


def exact_quotient(num: str | Column, den: str | Column) -> Column:
    """``num / den`` of two whole numbers as an exact decimal (NULL for 0)."""
    return F.try_divide(col(num).cast("decimal(38,0)"), col(den).cast("decimal(38,0)"))


def number_text(c: str | Column, digits: int = 1) -> Column:
    """A number rounded half away from zero, as text without a trailing ``.0``.

    Decimal input (see :func:`exact_quotient`) is rounded exactly; double
    input is rounded as :func:`round_half_away` does. 17.0 gives ``17``.
    """
    x = col(c)
    rounded = F.round(x, digits).cast(f"decimal(38,{digits})").cast("string")
    return F.regexp_replace(rounded, r"\.0+$", "")


def nan_to_null(c: str | Column) -> Column:
    """Replace NaN by NULL in a double column."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def utc_month(ts: str = "timestamp") -> Column:
    """First day of the UTC month, as a date."""
    return F.trunc(F.to_date(F.col(ts)), "month")


def utc_hour(ts: str = "timestamp") -> Column:
    """Timestamp truncated to the UTC clock hour."""
    return F.date_trunc("hour", F.col(ts))
