"""Column expressions shared by the operators: bands, measures, claims, parsing."""

from .bands import BAND_EDGES, LONG_LABELS, SHORT_LABELS, band_id, band_label, long_label, short_label
from .measures import (
    dec,
    exact_mean,
    mean_of,
    orders_count,
    per_unit,
    ratio_pct,
    rounded,
    snap,
    units_sum,
    whole_rounded,
)

__all__ = [
    "BAND_EDGES",
    "LONG_LABELS",
    "SHORT_LABELS",
    "band_id",
    "band_label",
    "dec",
    "exact_mean",
    "long_label",
    "mean_of",
    "orders_count",
    "per_unit",
    "ratio_pct",
    "rounded",
    "short_label",
    "snap",
    "units_sum",
    "whole_rounded",
]
