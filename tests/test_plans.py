"""Plan shape: pushed-down filters, no Python evaluation, no cartesian
products, one shuffle of matched tokens, and results that do not depend on
partitioning."""

import contextlib
import io
import os

from hazardgeo.operators import insights as I
from hazardgeo.operators import monitor as M
from hazardgeo.operators import places as P
from hazardgeo.operators.follow_on_hazards import follow_on_hazards
from hazardgeo.plans import ingest, jobs
from hazardgeo.schemas import GAZETTEER
from hazardgeo.sources.corpus import search_articles, tag_articles
from hazardgeo.sources.tables import read_table

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def rows_shuffled(df):
    """Rows that the collected ``df`` sent through its shuffles."""
    def nodes(plan):
        if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
            plan = plan.executedPlan()
        while plan.getClass().getSimpleName() in ("ResultQueryStageExec", "ShuffleQueryStageExec"):
            plan = plan.plan()
        yield plan
        for i in range(plan.children().size()):
            yield from nodes(plan.children().apply(i))

    return sum(node.metrics().apply("shuffleRecordsWritten").value() for node in nodes(df._jdf.queryExecution().executedPlan())
               if node.getClass().getSimpleName() == "ShuffleExchangeExec")


def test_filter_reaches_the_scan(spark, data_root):
    plan = plan_text(jobs.run_filter_events(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(publishedAt), GreaterThanOrEqual(publishedAt,2024-03-01)" in plan
    assert "LessThanOrEqual(publishedAt,2024-03-08)" in plan
    assert "ReadSchema: struct<doc_id:string,url:string,publishedAt:string,disaster_type:string>" in plan


def test_no_python_or_cartesian_work(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for job in (jobs.run_extract_locations, jobs.run_keyword_overlap, jobs.run_country_type_breakdown,
                jobs.run_match_alerts, jobs.run_dashboard_kpis, jobs.run_dedupe_by_url,
                jobs.run_search_articles, jobs.run_monthly_trends):
        plan = plan_text(job(spark, folder))
        assert not any(word in plan for word in FORBIDDEN), job.__name__


def test_place_matching_shuffles_only_matches(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = plan_text(P.extract_locations(read_table(spark, folder, "articles"),
                                         read_table(spark, folder, "gazetteer")))
    assert "BroadcastHashJoin" in plan
    # Matched names are shuffled once, by article; nothing else of an article is.
    exchanges = [line for line in plan.splitlines() if "Arguments: hashpartitioning(" in line]
    by_article = [line for line in exchanges if "hashpartitioning(article_id" in line]
    assert len(by_article) == 1
    assert "title" not in by_article[0] and "name" not in by_article[0]


def test_results_do_not_depend_on_partitioning(spark, data_root):
    events = read_table(spark, os.path.join(data_root, "odd"), "disaster_events")
    for parts in (1, 13):
        spread = events.repartition(parts)
        for build in (lambda e: I.type_distribution(I.event_facts(e)),
                      lambda e: I.top_countries(I.event_countries(I.event_facts(e))),
                      lambda e: M.dashboard_kpis(M.filter_events(e, "All", "2024-02-01", "2024-03-08"))):
            assert sorted(build(spread).collect()) == sorted(build(events).collect())


def test_names_sharing_a_common_word_are_not_shuffled(spark):
    places = [(f"Gulf of X{i}", "LOC", 1.0, 1.0, None, 1) for i in range(50)]
    articles = spark.createDataFrame([(1, "Gulf of X7 and shores of the Gulf of Y", None)], "article_id long, title string, description string")
    found = P.place_spans(articles, spark.createDataFrame(places, GAZETTEER))
    assert [tuple(r) for r in found.collect()] == [(1, 0, 3, "Gulf of X7")]
    assert rows_shuffled(found) <= 2


def test_events_of_a_crowded_place_are_copied_few_times(spark):
    """Four hundred reports of two hazards at one place within days (made up for the test)."""
    place = "named_struct('name', 'X', 'latitude', 10 + id / 1e5, 'longitude', 20D, 'address', 'a')"
    events = spark.range(400).selectExpr("if(id % 2 = 0, 'flood', 'storm') AS disaster_type", f"array({place}) AS locations",
                                         "date_format(timestamp_seconds(1704400000 + id * 600), \"yyyy-MM-dd'T'HH:mm:ss'Z'\") AS publishedAt")
    # Rows shuffled for a broadcast aren't counted, so all joins shuffle here.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = follow_on_hazards(events)
        assert sorted((r[0], r[2], r[3], r[4]) for r in report.collect()) == [("flood", 200, 200, 199), ("storm", 200, 199, 200)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert rows_shuffled(report) < 15 * 400


def test_events_are_chosen_without_moving_texts(spark, data_root):
    articles, terms, gazetteer = (read_table(spark, os.path.join(data_root, "sf0.001"), name)
                                  for name in ("articles", "hazard_terms", "gazetteer"))
    tagged = search_articles(articles, terms, None, None, collected_bound=False)
    plan = plan_text(ingest.with_places(ingest.without_texts(tagged), gazetteer, texts=ingest.english(articles)))
    moved = [node.splitlines()[1] for node in plan.split("\n\n") if ") Exchange\n" in node]
    assert moved and not any("title#" in columns or "content#" in columns for columns in moved)


def test_keywords_are_whole_words_in_any_script(spark):
    """Articles and keywords made up for the test."""
    columns = "article_id long, title string, description string, content string"
    articles = spark.createDataFrame([(1, "Flooding", None, "no storm"), (2, "FLOOD", None, None), (3, None, "ΣΕΙΣΜΟΣ!", None),
                                      (2, "FLOOD", None, None), (4, None, None, None)], columns)
    for words, expected in ((["flood"], [(2, "flood")]), (["flood", "σεισμος"], [(2, "flood"), (3, "σεισμος")]), (["storm", "C.D"], [(1, "storm")])):
        terms = spark.createDataFrame(list(enumerate(words)), "keyword_rank long, disaster_type string")
        found = tag_articles(articles, terms).select("article_id", "disaster_type").collect()
        assert sorted(map(tuple, found)) == expected
