"""Text helpers: white-space stripping, comma fields, prefixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of a field: space, tab, line feed,
# carriage return, vertical tab and form feed.
WHITE_SPACE = " \t\n\r\x0b\x0c"


def strip(col: Column | str) -> Column:
    """Remove leading and trailing white space, like Python's ``str.strip``.

    ``trim`` with an explicit character set runs without a regular
    expression (plain ``trim`` would only remove spaces).
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(WHITE_SPACE))


def comma_fields(line: Column | str) -> Column:
    """All comma-separated fields of a line, empty ones kept (a blank line has one)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, ",", -1)


def field(fields: Column, position: int) -> Column:
    """Field ``position`` (1-based) stripped of white space, NULL when missing."""
    return strip(F.get(fields, position - 1))


def starts_with_any(col: Column, prefixes: list[str]) -> Column:
    """True when ``col`` starts with at least one prefix (case-sensitive)."""
    if not prefixes:
        return F.lit(False)
    cond = None
    for p in prefixes:
        c = col.startswith(F.lit(p))
        cond = c if cond is None else (cond | c)
    return cond


def clean_prefixes(prefixes: list[str]) -> list[str]:
    """Strip each requested prefix, drop blank ones and repeats, keep order."""
    seen: list[str] = []
    for p in prefixes:
        s = (p or "").strip()
        if s and s not in seen:
            seen.append(s)
    return seen
