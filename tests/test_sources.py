"""Reading tables and the event store, including absent locations."""

import os

from hazardgeo import schemas
from hazardgeo.sources.events import EventStore, read_events
from hazardgeo.sources.tables import read_table


def test_absent_event_store_reads_as_empty(spark, work_dir):
    missing = os.path.join(work_dir, "no-such-store")
    events = read_events(spark, missing)
    assert events.count() == 0
    assert events.columns == [f.name for f in schemas.EVENTS.fields] + ["location_count"]
    store = EventStore(spark, missing, base=os.path.join(work_dir, "no-base"))
    assert store.read().count() == 0
    assert store.read().schema == schemas.STORE
    assert store.next_batch_id() == 0


def test_tables_read_with_declared_schemas(spark, data_root):
    folder = os.path.join(data_root, "odd")
    for name in ("articles", "search_responses", "gazetteer", "hazard_terms", "disaster_events",
                 "signups", "alert_prefs"):
        df = read_table(spark, folder, name)
        assert df.columns == [f.name for f in
                              {"articles": schemas.CORPUS, "search_responses": schemas.RESPONSE,
                               "gazetteer": schemas.GAZETTEER, "hazard_terms": schemas.HAZARD_TERMS,
                               "disaster_events": schemas.EVENTS, "signups": schemas.SIGNUPS,
                               "alert_prefs": schemas.ALERT_PREFS}[name].fields]
        assert df.count() > 0
