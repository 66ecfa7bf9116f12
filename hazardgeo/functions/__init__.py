"""Column expressions shared by the operators; all run inside the JVM."""

from hazardgeo.functions.display import (
    MARKER_COLORS,
    location_count,
    location_names,
    marker_color,
)
from hazardgeo.functions.text import (
    TOKEN_PATTERN,
    analysis_text,
    capitalize,
    country_of,
    lower_tokens,
    split_regions,
    ticker_label,
    tokens,
    tooltip,
)
from hazardgeo.functions.time import (
    ISO_PATTERN,
    date_parts,
    iso_bound,
    parse_published,
    utc_literal,
)

__all__ = [
    "ISO_PATTERN",
    "MARKER_COLORS",
    "TOKEN_PATTERN",
    "analysis_text",
    "capitalize",
    "country_of",
    "date_parts",
    "iso_bound",
    "location_count",
    "location_names",
    "lower_tokens",
    "marker_color",
    "parse_published",
    "split_regions",
    "ticker_label",
    "tokens",
    "tooltip",
    "utc_literal",
]
