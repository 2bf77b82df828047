"""Number parsing and formatting rules for vendor payloads and file sinks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written as a JSON string: optional sign, digits with an
# optional fraction, optional exponent; no spaces.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def double_to_long(value: Column) -> Column:
    """Truncate a double toward zero; null for NaN, infinities or values outside 64 bits.

    The greatest long is no double: the next one up, 2^63, must not pass for it.
    """
    return F.when((value >= F.lit(-(2.0**63))) & (value < F.lit(2.0**63)), value.try_cast("long"))


def plain_decimal(value: Column) -> Column:
    """Shortest decimal text of a double in plain notation.

    No exponent and no trailing ``.0``: 100.0 prints ``100`` and 1e-05 prints
    ``0.00001``. The digits are the JVM's shortest round-trip digits of the
    double; only their placement is rewritten, so the text reads back as the
    same double.
    """
    text = value.cast("string")
    sci = text.contains("E")
    negative = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    mantissa = F.regexp_extract(text, r"^-?([0-9.]+)E", 1)
    exponent = F.regexp_extract(text, r"E(-?[0-9]+)$", 1).cast("int")
    digits = F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), r"0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    # Position of the decimal point counted from the first digit.
    point = F.instr(mantissa, ".") - 1 + exponent
    n = F.length(digits)
    placed = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n)))
        .otherwise(F.concat(F.substring(digits, 1, point), F.lit("."), F.substring(digits, point + 1, 1 << 20)))
    )
    plain = F.when(sci, F.concat(negative, placed)).otherwise(F.regexp_replace(text, r"\.0$", ""))
    return F.when(value.isNotNull(), plain)
