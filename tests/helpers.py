"""Small helpers shared by the tests."""

from collections import Counter
from decimal import Decimal


def norm(value):
    if isinstance(value, Decimal):
        return format(value.normalize(), "f") if value == value else "nan"
    if isinstance(value, float):
        return repr(round(value, 6))
    return str(value)


def bag(rows):
    """Rows as a multiset of normalized tuples (order and decimal scale ignored)."""
    return Counter(tuple(norm(v) for v in row) for row in rows)


def d(text):
    return Decimal(text) if text is not None else None
