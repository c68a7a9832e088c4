"""Canonical series IDs and filter predicates for label sets."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for a missing label when labels are flattened into columns.
MISSING_LABEL = "N/A"


def sorted_labels(labels: Column | str) -> Column:
    """Return a label map's entries sorted by name, so Spark can compare and hash them. A null map counts as empty."""
    return F.coalesce(F.sort_array(F.map_entries(labels)), F.array())


def series_id(labels: Column | str) -> Column:
    """Serialize a label map as compact JSON with sorted keys, so equal label sets get the same ID."""
    return F.to_json(F.map_from_entries(sorted_labels(labels)))


def get_series_labels(series: Column | str) -> Column:
    """Parse a series ID back into its label map."""
    return F.from_json(series, "map<string, string>")


def get_label_or_default(
    labels: Column, name: str, default: str = MISSING_LABEL
) -> Column:
    """Return a label's value, or `default` if the label is missing or the map is null."""
    return F.coalesce(labels[name], F.lit(default))


@dataclass(frozen=True)
class SeriesSelector:
    """Selects series that match a metric name and all label matchers. A missing label counts as an empty string."""

    metric: str
    equal: Mapping[str, str] = field(default_factory=dict)
    not_equal: Mapping[str, str] = field(default_factory=dict)

    def matches(self) -> Column:
        """Build the filter predicate over the `metric` and `labels` columns of raw samples."""
        labels = F.col("labels")
        predicate = F.col("metric") == self.metric
        for name, value in self.equal.items():
            predicate &= get_label_or_default(labels, name, "") == value
        for name, value in self.not_equal.items():
            predicate &= get_label_or_default(labels, name, "") != value
        return predicate
