"""Lenient parsing and unit conversion of report fields.

Report files carry every field as text.  Junk in one cell must become null
in that cell only, so every cast is guarded by a pattern and done with
``try_cast``: Spark's own string-to-double cast would accept ``5d`` and
``NaN``, and its string-to-bigint cast would reject ``7.0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_ws

# Age unit -> factor to years.
AGE_FACTORS = {"YR": 1.0, "DEC": 10.0, "MON": 1.0 / 12, "WK": 1.0 / 52.18, "DY": 1.0 / 365.25,
               "HR": 1.0 / 8766}
AGE_RANGE = (0.0, 120.0)

# Weight unit -> factor to kilograms.
WEIGHT_FACTORS = {"KG": 1.0, "LBS": 0.453592, "LB": 0.453592}
WEIGHT_RANGE = (1.0, 500.0)

ID_PATTERN = r"^[0-9]+(\.0*)?$"
NUMBER_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$"


def parse_id(c: Column) -> Column:
    """Report ids: digits, optionally followed by '.' and zeros, outer blanks aside.

    Anything else (``1234567801A``, empty text, null) gives null.
    """
    plain = c.try_cast("bigint")
    s = strip_ws(c)
    digits = F.regexp_extract(s, r"^([0-9]+)", 1)
    slow = F.when(s.rlike(ID_PATTERN), digits.try_cast("bigint"))
    # Plain digit text, the usual case, needs no pattern at all.
    return F.when(c.rlike(r"^[0-9]+$"), plain).otherwise(slow)


def parse_number(c: Column) -> Column:
    """Decimal or exponent notation as double; junk, ``NaN`` and ``5d`` give null."""
    return F.when(c.rlike(NUMBER_PATTERN), F.trim(c).try_cast("double"))


def _factor(unit: Column, factors: dict[str, float]) -> Column:
    m = F.create_map(*[x for k, v in factors.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, F.upper(unit))


def convert_unit(value: Column, unit: Column, factors: dict[str, float],
                 bounds: tuple[float, float]) -> Column:
    """``value * factor(upper(unit))``; null for an unknown unit or out of bounds."""
    v = value * _factor(unit, factors)
    return F.when(v.between(bounds[0], bounds[1]), v)


def age_to_years(age: Column, age_cod: Column) -> Column:
    """Age in years from the reported age and its (untrimmed) unit code."""
    return convert_unit(age, age_cod, AGE_FACTORS, AGE_RANGE)


def weight_to_kg(wt: Column, wt_cod: Column) -> Column:
    """Weight in kilograms from the reported weight and its unit code."""
    return convert_unit(wt, wt_cod, WEIGHT_FACTORS, WEIGHT_RANGE)


def parse_report_date(c: Column) -> Column:
    """``yyyyMMdd`` as a date; partial, impossible or malformed dates give null."""
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def round_half_even(c: Column, places: int = 2) -> Column:
    """Half-even rounding of a double."""
    return F.bround(c, places)
