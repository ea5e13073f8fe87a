"""Format Python values and column names as Spark SQL literals and identifiers."""

import math
from collections.abc import Iterable
from datetime import date


def quoted(name: str) -> str:
    """Quote a column name with backticks, escaping any it contains."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Return a double literal. Spark would parse a bare ``0.1`` as a decimal, which has different arithmetic."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )


def text(value: str) -> str:
    """Return an escaped string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def date_literal(value: date) -> str:
    """Return a date literal."""
    return f"DATE'{value.isoformat()}'"


def array(items: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(items)})"


def record(**fields: str) -> str:
    """Build a struct with one named field per keyword argument."""
    return f"named_struct({', '.join(f'{text(name)}, {value}' for name, value in fields.items())})"
