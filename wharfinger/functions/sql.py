"""Helpers for escaping SQL identifiers and literals, both of which may come from source files."""

from __future__ import annotations

from collections.abc import Iterable

# Spark substitutes config values or environment variables for ``${name}``, even inside a literal.
_ESCAPES = {"\\": "\\\\", "'": "\\'", "${": "$\\{"}


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, handling any dots or backticks in it."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str | None) -> str:
    """Return ``text`` as an escaped SQL string literal, or ``NULL`` for None."""
    if text is None:
        return "NULL"
    for special, escaped in _ESCAPES.items():
        text = text.replace(special, escaped)
    return f"'{text}'"


def literal_list(values: Iterable[str]) -> str:
    """Return a parenthesized list of string literals for an ``IN`` clause."""
    return f"({', '.join(map(literal, values))})"


def string_array(values: Iterable[str]) -> str:
    """Return SQL for a constant array of strings."""
    return f"CAST(array{literal_list(values)} AS array<string>)"


def column_array(names: Iterable[str]) -> str:
    """Return SQL for an array of the named columns' values."""
    return f"array({', '.join(map(quoted, names))})"


def if_matches(text: str, pattern: str, value: str) -> str:
    """Return SQL that evaluates to ``value`` if ``text`` fully matches ``pattern``, or null otherwise."""
    anchored_pattern = rf"^(?:{pattern})\z"
    return f"if({text} RLIKE {literal(anchored_pattern)}, {value}, NULL)"
