"""The six price bands and their three labelings.

A band is picked by the first upper edge the price lies below; lower edges are
inclusive and everything from the last edge up is the top band.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper edges of bands 1 to 5, in dollars; band 6 is 80 and up.
BAND_EDGES: tuple[int, ...] = (10, 20, 30, 50, 80)

# Long labels, used by the band demand and revenue/volume reports (en dash U+2013).
LONG_LABELS: tuple[str, ...] = (
    "Band 1: Under $10",
    "Band 2: $10–$20",
    "Band 3: $20–$30",
    "Band 4: $30–$50",
    "Band 5: $50–$80",
    "Band 6: $80+",
)

# Short labels, used by the per-persona band reports (en dash U+2013).
SHORT_LABELS: tuple[str, ...] = (
    "Under $10",
    "$10–$20",
    "$20–$30",
    "$30–$50",
    "$50–$80",
    "$80+",
)


def band_id(price: Column | str = "price", edges: Sequence[int | Decimal] = BAND_EDGES) -> Column:
    """Band number, 1 for the lowest band, for a price column."""
    price = F.col(price) if isinstance(price, str) else price
    expr = None
    for i, edge in enumerate(edges, start=1):
        cond = price < F.lit(Decimal(str(edge)))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(edges) + 1)).cast("int")


def band_label(band: Column | str, labels: Sequence[str]) -> Column:
    """Label of a band number from a list of labels in band order."""
    band = F.col(band) if isinstance(band, str) else band
    expr = None
    for i, label in enumerate(labels, start=1):
        cond = band == F.lit(i)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def long_label(band: Column | str = "band_id") -> Column:
    return band_label(band, LONG_LABELS)


def short_label(band: Column | str = "band_id") -> Column:
    return band_label(band, SHORT_LABELS)
