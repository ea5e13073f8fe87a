"""Null-safe boolean logic, lookups and binning. A comparison with null is treated as false."""

from collections.abc import Iterable, Mapping

from rampwatch.functions.literals import text


def is_true(condition: str) -> str:
    """Evaluate ``condition``, treating null as false."""
    return f"coalesce({condition}, false)"


def as_int_flag(condition: str) -> str:
    """Return 1 if ``condition`` is true, or 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def case_when(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from ``(condition, value)`` pairs, evaluated in order."""
    branches = " ".join(f"WHEN {condition} THEN {value}" for condition, value in cases)
    return f"CASE {branches} ELSE {otherwise} END"


def lookup(key: str, mapping: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Map the string value of ``key`` to its expression in ``mapping``."""
    return case_when(
        ((f"{key} = {text(name)}", value) for name, value in mapping.items()), otherwise
    )


def band(value: str, bins: Mapping[float, str], default: str) -> str:
    """Bin ``value`` using labels keyed by inclusive lower bound. Nulls and values below all bins get ``default``."""
    descending = sorted(bins.items(), reverse=True)
    return case_when(
        ((f"{value} >= {lower}", text(label)) for lower, label in descending),
        text(default),
    )
