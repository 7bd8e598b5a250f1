"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^52, the resolution of the hashed uniforms below.
_TWO_52 = float(2**52)


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def ts_micros(c) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz``, with no time zone involved.

    Built from the calendar day and the time of day, so it is monotone in the
    wall-clock value whatever the session time zone.
    """
    c = col_of(c)
    days = F.datediff(c.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    secs = F.hour(c).cast("long") * F.lit(3600) + F.minute(c).cast("long") * F.lit(60)
    micros = (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("long")
    return days * F.lit(86_400_000_000) + secs * F.lit(1_000_000) + micros


def place_in(cuts, value) -> Column:
    """How many elements of an ascending array (of fewer than 2048) are at most ``value``, by
    binary search; 0 for a NULL array."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(11))])
    cuts, value = col_of(cuts), col_of(value)
    return F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(cuts, at + step - F.lit(1)) <= value, at + step).otherwise(at)
    )


def hashed_uniform(seed, *parts) -> Column:
    """A repeatable draw from U(0, 1) keyed by ``seed`` and the given columns.

    The first 13 hex digits of ``md5("seed:part:part...")`` give a 52-bit
    integer ``h``; the draw is ``(h + 0.5) / 2^52``, strictly inside (0, 1).
    It depends only on its inputs, never on partitioning or row order.
    """
    pieces = [F.lit(str(seed))] + [col_of(p).cast("string") for p in parts]
    digest = F.md5(F.concat_ws(":", *pieces))
    h = F.conv(F.substring(digest, 1, 13), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(_TWO_52)


def hashed_uniform_between(lo: float, hi: float, seed, *parts) -> Column:
    """A repeatable draw from U[lo, hi)."""
    return F.lit(lo) + F.lit(hi - lo) * hashed_uniform(seed, *parts)


def hashed_normal(seed, *parts) -> Column:
    """A repeatable standard normal draw (Box-Muller on two hashed uniforms)."""
    u1 = hashed_uniform(seed, F.lit("n1"), *parts)
    u2 = hashed_uniform(seed, F.lit("n2"), *parts)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)


def normalize_label(c) -> Column:
    """Lower case, trimmed, inner runs of spaces as one underscore."""
    return F.regexp_replace(F.lower(F.trim(col_of(c))), r"\s+", "_")


def round_to(c, digits: int = 6) -> Column:
    """``c`` rounded to ``digits`` decimals by scaling: round half away from
    zero on the binary product ``y = c * 10^digits``, then scale back.  Adding
    0.0 turns a rounded -0.0 into 0.0.

    The same result as ``round(y)``, from primitive operations: below 2^52
    the fraction ``|y| - floor(|y|)`` is exact, so comparing it with 0.5
    decides the tie rule; from 2^52 on ``y`` is already whole.  Spark's
    ``round`` goes through ``BigDecimal``, several times slower."""
    scale = float(10**digits)
    y = col_of(c) * F.lit(scale)
    a = F.abs(y)
    whole = F.floor(a).cast("double")
    up = F.when(a - whole >= F.lit(0.5), whole + F.lit(1.0)).otherwise(whole)
    rounded = F.when(a < F.lit(2.0**52), F.signum(y) * up).otherwise(y)
    return rounded / F.lit(scale) + F.lit(0.0)


def round_doubles(df, digits: int = 6):
    """Round every double column (and double arrays) to ``digits`` decimals,
    where a job's output is compared as text or hashed."""
    out = []
    for f in df.schema.fields:
        name = f.name
        t = f.dataType.simpleString()
        if t == "double":
            out.append(round_to(F.col(name), digits).alias(name))
        elif t == "array<double>":
            out.append(F.transform(F.col(name), lambda x: round_to(x, digits)).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)
