"""Column-level building blocks: each returns a ``Column`` built from Spark's own functions."""

from tessera.functions.text import (
    collapse_codes,
    map_codes,
    normalize_country,
    normalize_synonyms,
    product_category_id,
    product_short_key,
    strip_chars,
    strip_prefix,
    trim_spaces,
    untrimmed,
)
from tessera.functions.dates import null_after, parse_int_date, timestamp_literal
from tessera.functions.measures import derive_price, reconcile_amount, price_was_derived

__all__ = [
    "collapse_codes", "map_codes", "normalize_country", "normalize_synonyms",
    "product_category_id", "product_short_key", "strip_chars", "strip_prefix", "trim_spaces",
    "untrimmed", "null_after", "parse_int_date", "timestamp_literal", "derive_price",
    "reconcile_amount", "price_was_derived",
]
