"""Column expressions shared by the operators.  All run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction or a
# fraction alone, optional exponent.  Thousands separators, "NaN", "1d" and "1_0"
# do not match, so the parse agrees with a strict numeric reader.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal(c: Column | str) -> Column:
    """Text to double after trimming spaces; anything but a plain decimal number is null."""
    text = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so that comparisons and averages treat it as missing."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def map_label(c: Column | str, positive: str = "Yes", negative: str = "No") -> Column:
    """Exactly ``positive`` to 1, exactly ``negative`` to 0, anything else to null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col == positive, F.lit(1)).when(col == negative, F.lit(0)).cast("int")


def flag_label(c: Column | str, positive: str = "Yes") -> Column:
    """Exactly ``positive`` to 1 and every other value, null included, to 0."""
    col = F.col(c) if isinstance(c, str) else c
    return col.eqNullSafe(positive).cast("int")


def unit_hash(seed: int, *cols: Column | str) -> Column:
    """A uniform double in [0, 1) from a seeded 64-bit hash of the columns.

    Randomness keyed by (seed, row key) is independent of partitioning and row order,
    unlike ``rand``.
    """
    h = F.xxhash64(F.lit(seed), *cols)
    # Top 53 bits of the unsigned hash -> [0, 1).
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A seeded 64-bit hash of the columns (signed long)."""
    return F.xxhash64(F.lit(seed), *cols)


def standard_normal(seed: int, *cols: Column | str) -> Column:
    """A standard normal draw per row by the Box-Muller transform of two keyed hashes."""
    u1 = unit_hash(seed, F.lit("u1"), *cols)
    u2 = unit_hash(seed, F.lit("u2"), *cols)
    # 1 - u1 lies in (0, 1], so the logarithm is finite.
    return F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)


def safe_ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """num / den, or ``default`` when den is 0 or null."""
    ratio = F.try_divide(num.cast("double"), den.cast("double"))
    return ratio if default is None else F.coalesce(ratio, F.lit(default))
