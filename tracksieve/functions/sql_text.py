"""Helpers for quoting identifiers and formatting literals in SQL expressions.

Wide expressions are built as SQL strings because a string reaches the JVM in one Py4J call,
whereas the same expression tree built from Column operators takes several calls per node.
"""

import math


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Format ``value`` as a SQL double literal without losing precision."""
    return f"{float(value)!r}d" if math.isfinite(value) else f"double('{float(value)}')"


def text(value: str) -> str:
    """Format ``value`` as a SQL string literal, escaping backslashes and single quotes."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
