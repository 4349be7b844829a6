"""Number rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def finite_decimal(text: Column) -> Column:
    """``text`` as a double when it holds a finite decimal number, else null.

    A plain cast also takes type suffixes (``12d``), hexadecimal and ``NaN``.
    """
    number = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(number) != F.lit(float("inf")), number)


def shortest_decimal(x: Column) -> Column:
    """``x`` (a finite double) as short decimal text that reads back to the same
    double, never with an exponent; whole numbers have no fraction ('500',
    '527.28', '0.00003').

    The digits are those of the double's own text, which beyond ordinary magnitudes
    is ``d.dddE±n``; the point is then moved by ``n`` places.
    """
    text = x.cast("string")
    pattern = r"^-?([0-9])\.([0-9]+)E(-?[0-9]+)$"
    fraction = F.regexp_replace(F.regexp_extract(text, pattern, 2), "0+$", "")
    digits = F.concat(F.regexp_extract(text, pattern, 1), fraction)
    places = F.regexp_extract(text, pattern, 3).try_cast("int")
    missing = places - F.length(fraction)
    unsigned = (
        F.when(places < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -places - 1), digits))
        .when(missing >= 0, F.concat(digits, F.repeat(F.lit("0"), missing)))
        .otherwise(F.concat(F.substring(digits, F.lit(1), places + 1), F.lit("."),
                            F.substring(digits, places + 2, F.length(digits))))
    )
    return F.when(text.contains("E"), F.concat(F.when(x < 0, "-").otherwise(""), unsigned)).otherwise(
        F.when(x == 0, "0").otherwise(F.regexp_replace(text, r"\.0$", "")))
