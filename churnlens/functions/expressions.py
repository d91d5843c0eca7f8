"""Column expressions shared by the cleaning, snapshot and modelling jobs.

Every helper returns a native ``Column`` so that the work stays inside
Spark's generated code; nothing here calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event type of a purchase of one unit of a product.
PURCHASE = "buy_order"

# Text of a whole number as exported by the source system: digits, optionally
# followed by a decimal point and zeros ("118464.0").
WHOLE_NUMBER_TEXT = r"^[0-9]+(\.0+)?$"
# Text of a price: digits with up to two decimals, extra trailing zeros allowed.
PRICE_TEXT = r"^[0-9]+(\.[0-9]{0,2}0*)?$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True for null, empty or white-space-only text."""
    c = col(c)
    return c.isNull() | (c.rlike(r"^\s*$"))


def blank_to_null(c: str | Column) -> Column:
    """Blank text (empty or only white space) becomes NULL; other text is kept."""
    c = col(c)
    return F.when(~is_blank(c), c)


def parse_whole_number(c: str | Column, what: str, dtype: str = "bigint") -> Column:
    """Parse float-formatted id text (``'118464.0'`` or ``'118464'``) to an integer.

    Blank text gives NULL. Any other text stops the job with an error that
    names the offending value, instead of silently turning it into NULL.
    """
    c = col(c)
    return (
        F.when(is_blank(c), F.lit(None).cast(dtype))
        .when(c.rlike(WHOLE_NUMBER_TEXT), F.regexp_extract(c, r"^([0-9]+)", 1).cast(dtype))
        .otherwise(F.raise_error(F.concat(F.lit(f"cannot parse {what}: '"), c, F.lit("'"))).cast(dtype))
    )


def parse_price(c: str | Column, scale: int = 2) -> Column:
    """Parse price text to ``decimal(18, scale)``; blank text gives NULL, other text fails."""
    c = col(c)
    dtype = f"decimal(18,{scale})"
    return (
        F.when(is_blank(c), F.lit(None).cast(dtype))
        .when(c.rlike(PRICE_TEXT), c.cast(dtype))
        .otherwise(F.raise_error(F.concat(F.lit("cannot parse price: '"), c, F.lit("'"))).cast(dtype))
    )


def is_purchase(event_type: str | Column = "event_type") -> Column:
    """True when the event is exactly ``buy_order``; case and spaces matter, NULL is false."""
    return F.coalesce(col(event_type) == F.lit(PURCHASE), F.lit(False))


def month_key(d: str | Column) -> Column:
    """``year * 12 + month``: consecutive integers for consecutive calendar months."""
    d = col(d)
    return F.year(d) * 12 + F.month(d)


def months_between_keys(first: str | Column, last: str | Column) -> Column:
    """Calendar-month boundaries crossed from ``first`` to ``last``."""
    return (month_key(last) - month_key(first)).cast("bigint")


def seeded_uniform(seed: int, key: str | Column) -> Column:
    """Repeatable number in [0, 1) per key: md5 of ``'<seed>:<key>'``, first 8 hex digits / 2^32.

    It depends only on the seed and the key, never on partitioning or run, so
    splits, folds and samples built on it are the same on every cluster.
    """
    text = F.concat(F.lit(f"{seed}:"), col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
