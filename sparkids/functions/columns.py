"""Reusable column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkids.constants import CATEGORIES

# Characters Python's str.strip() removes: ASCII and Unicode white space,
# including no-break and ideographic spaces and the information separators.
_EDGE_SPACE = r"[\s\p{Z}\x1c-\x1f\x85]"

# Plain decimal notation, with or without an exponent.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip(col: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode-aware)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, rf"^{_EDGE_SPACE}+|{_EDGE_SPACE}+$", "")


def strip_lower(col: Column | str) -> Column:
    """The same in lower case."""
    return F.lower(strip(col))


def recode(col: Column | str, mapping: Mapping[str, int]) -> Column:
    """Map values through a literal dictionary; other values become null."""
    c = F.col(col) if isinstance(col, str) else col
    expr = F.lit(None).cast("int")
    for key, code in mapping.items():
        expr = F.when(c == F.lit(key), F.lit(code)).otherwise(expr)
    return expr


def yes_no_flag(col: Column | str) -> Column:
    """Clean free-text yes/no: 'yes' is 1, 'no' is 0, anything else is null."""
    return recode(strip_lower(col), {"yes": 1, "no": 0})


def class_code(category: Column | str, classes: Sequence[str] = CATEGORIES) -> Column:
    """Position of a category name in ``classes`` (0-based), null if absent."""
    c = F.col(category) if isinstance(category, str) else category
    pos = F.array_position(F.array(*[F.lit(x) for x in classes]), c)
    return F.when(pos > 0, pos - 1).cast("int")


def class_name(code: Column | str, classes: Sequence[str] = CATEGORIES) -> Column:
    """Inverse of :func:`class_code`."""
    c = F.col(code) if isinstance(code, str) else code
    return F.try_element_at(F.array(*[F.lit(x) for x in classes]), c.cast("int") + 1)


def argmax(values: Column | str) -> Column:
    """0-based index of the largest element; the first wins a tie."""
    v = F.col(values) if isinstance(values, str) else values
    return (F.array_position(v, F.array_max(v)) - 1).cast("int")


def log_sum_exp(values: Column | str) -> Column:
    """log(sum(exp(v))) computed stably around the largest element."""
    v = F.col(values) if isinstance(values, str) else values
    m = F.array_max(v)
    return m + F.log(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))


def cross_entropy(logits: Column | str, label: Column | str) -> Column:
    """-log softmax(logits)[label] for a 0-based class code."""
    lg = F.col(logits) if isinstance(logits, str) else logits
    y = F.col(label) if isinstance(label, str) else label
    return log_sum_exp(lg) - F.element_at(lg, y + 1)
