"""Binning of numeric values into labelled bands."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bands:
    """Contiguous ranges, each defined by a lower edge and a label. The last is open-ended."""

    lower_edges: Sequence[float]
    labels: Sequence[str]

    def __post_init__(self) -> None:
        if not self.labels or len(self.lower_edges) != len(self.labels):
            raise ValueError("Bands need one lower edge for each label")
        if list(self.lower_edges) != sorted(set(self.lower_edges)):
            raise ValueError(f"Band edges must ascend: {self.lower_edges}")

    def label(self, band_index: Column) -> Column:
        """Return the label for a 1-based band index."""
        return F.try_element_at(F.lit(list(self.labels)), band_index)


def _highest_matching_band(conditions: Sequence[Column]) -> Column:
    candidates = [
        F.when(condition, index) for index, condition in enumerate(conditions, 1)
    ]
    return F.coalesce(*reversed(candidates))


def threshold_band(value: Column, bands: Bands) -> Column:
    """Return the value's band label, treating *lower* edges as inclusive."""
    return bands.label(
        _highest_matching_band([value >= edge for edge in bands.lower_edges])
    )


def bin_number(value: Column, bands: Bands) -> Column:
    """Return the value's 1-based band index, treating *upper* edges as inclusive."""
    return _highest_matching_band([value > edge for edge in bands.lower_edges])


def cut_bins(value: Column, bands: Bands) -> Column:
    """Return the label for :func:`bin_number`, or null at or below the first edge."""
    return bands.label(bin_number(value, bands))
