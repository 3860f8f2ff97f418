"""The expected code tables: elements and the three flag kinds.

Ids run from 1 in the order listed. Codes are case-sensitive.
"""

from __future__ import annotations

# Element codes, in id order.
ELEMENT_CODES = ["PRCP", "SNOW", "SNWD", "TMAX", "TMIN"]
# Measurement flag codes, in id order.
MFLAG_CODES = ["B", "D", "H", "K", "L", "O", "P", "T", "W"]
# Quality flag codes, in id order.
QFLAG_CODES = ["D", "G", "I", "K", "L", "M", "N", "O", "R", "S", "T", "W", "X", "Z"]
# Source flag codes, in id order (lower and upper case are different sources).
SFLAG_CODES = ["0", "6", "7", "A", "a", "B", "b", "C", "D", "E", "F", "G", "H", "I", "K", "M", "m", "N", "Q", "R", "r", "S", "s", "T", "U", "u", "W", "X", "Z", "z"]

EXPECTED_CODES = {
    "element": ELEMENT_CODES,
    "mflag": MFLAG_CODES,
    "qflag": QFLAG_CODES,
    "sflag": SFLAG_CODES,
}


def expected_rows() -> list[tuple[str, str, int]]:
    """(kind, code, id) for every expected code."""
    return [(kind, code, i) for kind, codes in EXPECTED_CODES.items() for i, code in enumerate(codes, start=1)]
