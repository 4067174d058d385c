"""Text cleansing expressions.

Trimming means removing the space character (U+0020) only: tabs, carriage
returns and other white space are data and stay unless removed explicitly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.schemas import UNKNOWN_LABEL

CARRIAGE_RETURN = "\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Leading and trailing spaces removed; other white space kept."""
    return F.btrim(_col(c), F.lit(" "))


def untrimmed(c: Column | str) -> Column:
    """True when a non-NULL value has a leading or trailing space, NULL for NULL."""
    c = _col(c)
    return c != trim_spaces(c)


def strip_chars(c: Column | str, chars: str) -> Column:
    """Every occurrence of each character in ``chars`` deleted."""
    return F.translate(_col(c), chars, "")


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """One leading ``prefix`` removed when present (case-sensitive)."""
    c = _col(c)
    return F.when(c.startswith(prefix), F.substr(c, F.lit(len(prefix) + 1))).otherwise(c)


def map_codes(c: Column | str, mapping: Mapping[str, str], default: str = UNKNOWN_LABEL) -> Column:
    """Trimmed, upper-cased code looked up in ``mapping``; anything else gives ``default``."""
    code = F.upper(trim_spaces(c))
    expr = None
    for key, label in mapping.items():
        expr = F.when(code == key, label) if expr is None else expr.when(code == key, label)
    return expr.otherwise(default)


def collapse_codes(c: Column | str) -> Column:
    """Carriage returns removed, spaces trimmed: the comparable form of an ERP code."""
    return trim_spaces(strip_chars(c, CARRIAGE_RETURN))


def normalize_synonyms(
    c: Column | str, groups: Mapping[str, Sequence[str]], default: str = UNKNOWN_LABEL
) -> Column:
    """Several upper-case spellings mapped to one label each; anything else gives ``default``."""
    code = F.upper(collapse_codes(c))
    expr = None
    for label, names in groups.items():
        cond = code.isin(list(names))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def normalize_country(c: Column | str, aliases: Mapping[str, Sequence[str]]) -> Column:
    """Known aliases mapped to a name; blank and NULL give ``n/a``; others pass through cleaned."""
    cleaned = collapse_codes(c)
    code = F.upper(cleaned)
    expr = F.when(cleaned.isNull() | (cleaned == ""), UNKNOWN_LABEL)
    for name, names in aliases.items():
        expr = expr.when(code.isin(list(names)), name)
    return expr.otherwise(cleaned)


def product_category_id(key: Column | str, width: int = 5) -> Column:
    """The category id inside a product key: its first ``width`` characters, '-' read as '_'."""
    return F.translate(F.substring(_col(key), 1, width), "-", "_")


def product_short_key(key: Column | str, width: int = 5) -> Column:
    """The product key after the category prefix and its separator (empty when shorter)."""
    return F.substr(_col(key), F.lit(width + 2))
