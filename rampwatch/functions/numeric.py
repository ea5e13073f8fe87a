"""Numeric expressions with safe division and explicit null handling."""

from rampwatch.functions.literals import double


def safe_divide(dividend: str, divisor: str, default: float | None = None) -> str:
    """Return the quotient if the divisor is positive, otherwise ``default``."""
    return f"IF(({divisor}) > 0, ({dividend}) / ({divisor}), {double(default)})"


def clip_lower(value: str, lower: float) -> str:
    """Clip ``value`` to a minimum of ``lower``. Unlike ``greatest``, this preserves nulls."""
    return f"IF(({value}) < {double(lower)}, {double(lower)}, {value})"


def clip(value: str, lower: float, upper: float) -> str:
    """Clip ``value`` to ``[lower, upper]``, preserving nulls."""
    return (
        f"IF(({value}) > {double(upper)}, {double(upper)}, {clip_lower(value, lower)})"
    )


def unit(value: str) -> str:
    """Clip ``value`` to [0, 1], treating null as 0."""
    return f"least(greatest({value}, 0D), 1D)"


def smoothstep(value: str) -> str:
    """Apply smoothstep interpolation over [0, 1], with zero slope at both ends. Null maps to 0."""
    clipped = unit(value)
    return f"({clipped} * {clipped} * (3 - 2 * {clipped}))"


def fill_missing(value: str, default: float) -> str:
    """Cast ``value`` to double and replace null and NaN with ``default``. Spark sorts NaN above every number."""
    return f"coalesce(nanvl(CAST({value} AS DOUBLE), {double(default)}), {double(default)})"


def cyclic_angle(value: str, period: int) -> str:
    """Convert ``value`` to an angle in radians on a cycle of length ``period``."""
    return f"(2 * pi() * {value} / {period})"


def search_sorted_right(sorted_array: str, value: str) -> str:
    """Count the elements <= ``value`` in an ascending, non-empty array using binary search."""
    bits = f"sequence(CAST(ceil(log2(size({sorted_array}))) AS INT), 0)"
    probe = "found + shiftleft(1, bit)"
    return f"aggregate({bits}, 0, (found, bit) -> IF(get({sorted_array}, {probe} - 1) <= {value}, {probe}, found))"
