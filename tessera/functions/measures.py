"""Repair of sales measures (amount, quantity, unit price).

Both repairs read the raw columns. A usable price is positive; otherwise the
price is derived as amount div quantity (truncated toward zero). The amount
is recomputed from a usable price, and kept as delivered when the price had
to be derived from it. Arithmetic is done on longs so nothing overflows here;
the load's type check rejects results that do not fit 32 bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _long(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("long")


def price_was_derived(price: Column | str) -> Column:
    """True when the delivered price cannot be used: NULL or not positive."""
    p = _long(price)
    return p.isNull() | (p <= 0)


def derive_price(amount: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """The delivered price when positive, else amount div quantity (NULL for 0 or NULL quantity)."""
    s, q, p = _long(amount), _long(quantity), _long(price)
    return F.when(p > 0, p).otherwise(F.call_function("div", s, F.nullif(q, F.lit(0))))


def reconcile_amount(amount: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """The line amount after repair.

    With a usable price: the delivered amount when quantity is missing and the
    amount is positive, otherwise quantity times price. With a derived price:
    the delivered amount when positive, or when present with a non-zero
    quantity; otherwise NULL.
    """
    s, q, p = _long(amount), _long(quantity), _long(price)
    with_price = F.when(q.isNull() & (s > 0), s).otherwise(q * p)
    keep_amount = (s > 0) | (s.isNotNull() & q.isNotNull() & (q != 0))
    derived = F.when(keep_amount, s)
    return F.when(p > 0, with_price).otherwise(derived)
