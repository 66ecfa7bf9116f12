"""Display expressions: marker colours and location lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Map marker colour per disaster type; any other type is drawn gray.
MARKER_COLORS = {
    "earthquake": "red",
    "flood": "blue",
    "hurricane": "purple",
    "tsunami": "darkblue",
    "wildfire": "orange",
    "tornado": "darkpurple",
    "cyclone": "pink",
    "landslide": "darkred",
    "volcano": "darkred",
    "drought": "beige",
}
DEFAULT_MARKER_COLOR = "gray"


def marker_color(disaster_type: Column) -> Column:
    """Marker colour for a type; exact, case-sensitive lookup, gray otherwise."""
    pairs = []
    for key, value in MARKER_COLORS.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.coalesce(
        F.try_element_at(F.create_map(*pairs), disaster_type), F.lit(DEFAULT_MARKER_COLOR)
    )


def location_names(locations: Column, sep: str | None = None) -> Column:
    """Names of a locations array in stored order, or joined by ``sep``."""
    names = F.transform(locations, lambda loc: loc["name"])
    if sep is None:
        return names
    return F.coalesce(F.array_join(names, sep), F.lit(""))


def location_count(locations: Column) -> Column:
    """Number of elements of a locations array, 0 when the array is null."""
    return F.when(locations.isNull(), F.lit(0)).otherwise(F.size(locations)).cast("long")
