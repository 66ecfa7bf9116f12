"""hazardgeo: a Spark engine that turns news articles into a geolocated table of
natural-hazard events and reports on it.

The pipeline tags articles with hazard keywords, finds the places they name
against a gazetteer, geocodes them, keeps one event per URL and appends the new
events to an event store. Reports read the store: headline figures, map points,
tables and count breakdowns by type, source, month, weekday and country.

Every job is a chain of DataFrame transformations; only sinks and ingest jobs
write. Time always comes in as an explicit ``as_of`` instant in UTC.
"""

from hazardgeo.session import build_session, scratch_root

__all__ = ["build_session", "scratch_root"]
