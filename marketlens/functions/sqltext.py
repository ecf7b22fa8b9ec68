"""SQL text fragments for the plain-SQL statements of each analysis.

Every analysis ships a plain SQL statement of what it returns (portable SQL run by
DuckDB over the stored tables), used to cross-check the Spark operators. These
helpers spell exact rounding in that SQL: DuckDB divides decimals as doubles, so
shares and means are computed from integers (cents, microseconds, counts) as
``sign(a) * ((2|a|*10^n + b) // 2b)``, which rounds a/b half away from zero exactly.
"""

from __future__ import annotations

MICROS_PER_DAY = 86_400_000_000


def cents(expr: str) -> str:
    """A decimal money expression as integer cents."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def micros(start: str, end: str) -> str:
    """end - start in integer microseconds."""
    return f"(epoch_us({end}) - epoch_us({start}))"


def rint(num: str, den: str, places: int) -> str:
    """round(num/den, places) * 10^places as an exact integer; den > 0 assumed."""
    scale = 10 ** places
    return (f"(sign(CAST(({num}) AS HUGEINT)) * ((2 * abs(CAST(({num}) AS HUGEINT)) * {scale} "
            f"+ CAST(({den}) AS HUGEINT)) // (2 * CAST(({den}) AS HUGEINT))))")


def rdiv(num: str, den: str, places: int) -> str:
    """round(num/den, places) half away from zero as DOUBLE; NULL if den is 0 or NULL."""
    scale = 10 ** places
    return (f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL "
            f"ELSE CAST({rint(num, den, places)} AS DOUBLE) / {scale} END)")


def rpct(part: str, whole: str, places: int) -> str:
    """100 * part / whole rounded half away from zero as DOUBLE."""
    return rdiv(f"100 * CAST(({part}) AS HUGEINT)", whole, places)


def rdays(total_micros: str, count: str, places: int) -> str:
    """Mean duration in days, rounded, from summed microseconds and a count."""
    return rdiv(total_micros, f"CAST(({count}) AS HUGEINT) * {MICROS_PER_DAY}", places)


def rmoney(total_cents: str, count: str, places: int) -> str:
    """A money mean or total from integer cents: total_cents / (100 * count), rounded."""
    return rdiv(total_cents, f"CAST(({count}) AS HUGEINT) * 100", places)
