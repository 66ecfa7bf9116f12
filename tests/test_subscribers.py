"""Sign-up and alert-setting rules on built rows. Users, emails and regions are
made up for the tests."""

import datetime as dt
from hazardgeo.schemas import ALERT_PREFS, EVENTS, HAZARD_TERMS, SIGNUPS

T0 = dt.datetime(2024, 1, 1)


def signups(spark):
    rows = [
        (1, "ana", "ana@x.example", None, T0),
        (1, "ana", "ana@x.example", None, T0),
        (2, "ana", "other@x.example", None, T0 + dt.timedelta(seconds=1)),
        (3, "Ana", "", None, T0),
        (4, "  ", "blank@x.example", (["flood"], None, "SMS"), T0),
        (5, None, "n@x.example", None, T0),
        (6, "bo", "bo@x.example", (None, ["Lyon"], None), T0 - dt.timedelta(days=1)),
    ]
    return spark.createDataFrame(rows, SIGNUPS)


def test_loading_again_registers_nobody_twice(spark, work_dir, data_root):
    import os

    from hazardgeo.plans import jobs

    folder = os.path.join(data_root, "sf0.001")
    target = os.path.join(work_dir, "subscribers")
    first = jobs.run_load_subscribers(spark, folder, subscriber_path=target).count()
    again = jobs.run_load_subscribers(spark, folder, subscriber_path=target,
                                      rejected_path=os.path.join(work_dir, "rejected"))
    assert first > 0 and again.count() == first
    assert again.select("username").distinct().count() == first
    reasons = {r["reason"] for r in spark.read.parquet(os.path.join(work_dir, "rejected")).collect()}
    assert reasons <= {"taken", "empty_field"} and "taken" in reasons


def test_alerts_are_delivered_once(spark, work_dir, data_root):
    import os

    from hazardgeo.plans import jobs

    folder = os.path.join(data_root, "sf0.01")
    log = os.path.join(work_dir, "deliveries")
    first = jobs.run_alert_deliveries(spark, folder, log_path=log).count()
    second = jobs.run_alert_deliveries(spark, folder, log_path=log).count()
    assert first > 0 and second == 0
    assert spark.read.parquet(log).count() == first


def test_merging_settings_keeps_the_rest_of_the_table(spark, work_dir, data_root):
    import os

    from hazardgeo.plans import jobs

    folder = os.path.join(data_root, "sf0.001")
    table, merged, again = (os.path.join(work_dir, name) for name in ("registered", "merged", "again"))
    jobs.run_load_subscribers(spark, folder, subscriber_path=table)
    settings = jobs.run_save_alert_preferences(spark, folder, subscriber_path=table, output_path=merged)
    assert settings.where("form_id is not null").count() > 0
    jobs.run_save_alert_preferences(spark, folder, subscriber_path=merged, output_path=again)
    assert sorted(spark.read.parquet(again).collect(), key=str) == sorted(spark.read.parquet(merged).collect(), key=str)
    unchanged = ["username", "request_id", "email", "created_at"]
    before, after = (sorted(spark.read.parquet(path).select(unchanged).collect(), key=str) for path in (table, merged))
    assert before == after
