"""SQL quoting and escaping for identifiers and data-derived literals."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9 _.,:/()+&<>#-]*")


def quoted(column: str) -> str:
    """Quote a column name so that dots and spaces are treated literally."""
    identifier = "`" + column.replace("`", "``") + "`"
    if "${" not in identifier:
        return identifier
    # The parser substitutes ${...} even inside backticks, so the dollar sign must be escaped.
    escaped = (
        identifier.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    )
    return f"IDENTIFIER('{escaped}')"


def text(value: str) -> str:
    """Build a string literal, hex-encoding text with special characters to bypass escaping and variable substitution."""
    if _PLAIN_TEXT.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def number(value: float | None) -> str:
    """Build a full-precision double literal."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    if not math.isfinite(value):
        return f"CAST('{value}' AS DOUBLE)"
    return f"{float(value)!r}D"


def array(elements: Iterable[str]) -> str:
    """Build an array from SQL expressions."""
    return f"array({', '.join(elements)})"
