"""Weekly forecasts of how many events of each hazard type a country will see."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardgeo.functions.time import as_utc, parse_published, utc_literal
from hazardgeo.operators.country_situation import located_country

WEEK = timedelta(weeks=1)
# A forecast is a pair's own weekly mean over its last weeks (None: all), drawn towards
# what its country and type let expect as if that had been seen for so many weeks more.
MEMORIES = (4, 12, None)
WAYS = [(memory, pull) for memory in MEMORIES for pull in (0.01, 0.25, 1.0, 4.0, 16.0, 64.0, 256.0)]
# Used while no earlier week has been forecast.
UNTRIED_WAY = WAYS.index((None, 16.0))
LEAST_EXPECTED = 0.001


def weekly_counts(events: DataFrame, start: datetime, as_of: datetime) -> DataFrame:
    """``country, disaster_type, week, n``: events from ``start`` until before ``as_of``, by week from 0.

    An event counts once for each country it names; one that names none is kept under a null country.
    """
    published = parse_published(F.col("publishedAt"))
    countries = F.filter(F.array_distinct(F.transform("locations", located_country)), lambda c: c.isNotNull())
    since = F.unix_micros("published_ts") - F.unix_micros(utc_literal(start))
    return (
        events.select("disaster_type", published.alias("published_ts"), countries.alias("countries"))
        .where(F.col("disaster_type").isNotNull() & (F.col("published_ts") >= utc_literal(start)) & (F.col("published_ts") < utc_literal(as_of)))
        .select(F.explode_outer("countries").alias("country"), "disaster_type", F.floor(since / (WEEK // timedelta(microseconds=1))).cast("int").alias("week"))
        .groupBy("country", "disaster_type", "week").agg(F.count(F.lit(1)).alias("n"))
    )


def surprise(expected: Column, actual: Column) -> Column:
    """Half the Poisson deviance: 0 for a perfect forecast, and larger the further it is off."""
    return expected - actual + F.when(actual > 0, actual * F.log(actual / expected)).otherwise(0.0)


def pair_histories(counts: DataFrame, weeks: int) -> DataFrame:
    """A row per country, type and week up to ``weeks``, with what the weeks before it held.

    Only pairs whose country and type both occur in earlier weeks, together or not.
    """
    # As many rows as there are hazard types.
    types = counts.groupBy("disaster_type").agg(F.min("week").alias("type_from")).collect()
    kinds = F.array(*[F.struct(F.lit(t["disaster_type"]).alias("disaster_type"), F.lit(t["type_from"]).alias("type_from")) for t in types])
    kinds = kinds.cast("array<struct<disaster_type: string, type_from: int>>")
    named = counts.where("country is not null")
    grid = (
        named.groupBy("country").agg(F.min("week").alias("country_from"))
        .select("country", "country_from", F.inline(kinds))
        .withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(weeks))))
        .join(named, ["country", "disaster_type", "week"], "left")
        .withColumn("n", F.coalesce("n", F.lit(0)))
    )
    before = Window.unboundedPreceding, -1
    per_country = Window.partitionBy("country").orderBy("week").rangeBetween(*before)
    per_pair = Window.partitionBy("country", "disaster_type").orderBy("week")
    seen = {f"seen_{memory}": F.sum("n").over(per_pair.rowsBetween(-memory if memory else before[0], -1)) for memory in MEMORIES}
    by_type = (
        named.groupBy("disaster_type", "week").agg(F.sum("n").alias("n"))
        .groupBy("disaster_type").agg(F.collect_list(F.struct("week", "n")).alias("type_weeks"))
    )
    earlier = F.filter("type_weeks", lambda at: at["week"] < F.col("week"))
    shares = by_type.withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(weeks)))).select(
        "disaster_type", "week", F.aggregate(earlier, F.lit(0).cast("long"), lambda total, at: total + at["n"]).alias("of_type")
    ).withColumn("share", F.col("of_type") / F.sum("of_type").over(Window.partitionBy("week")))
    return (
        grid.withColumn("of_country", F.sum("n").over(per_country)).withColumns(seen)
        .where("country_from < week and type_from < week")
        .join(F.broadcast(shares), ["disaster_type", "week"], "left")
    )


def forecast_hazard_events(events: DataFrame, start: datetime, as_of: datetime, judged_weeks: int = 8) -> DataFrame:
    """Expected events per country and type for the week from ``as_of`` and the ``judged_weeks`` before it.

    Each week is forecast from earlier weeks only. Of several ways to weigh a pair's own
    past against its country's and type's, the one is used that would have forecast all
    earlier weeks best. ``actual_count`` is null for the week that hasn't happened yet.
    ``start`` and ``as_of`` lie whole weeks apart. Without any event the result is empty.
    """
    weeks = (as_utc(as_of) - as_utc(start)) // WEEK
    counts = weekly_counts(events, start, as_of).checkpoint()
    usual = F.coalesce(F.col("of_country") / F.col("week") * F.col("share"), F.lit(0.0))
    ways = [
        F.greatest((F.col(f"seen_{memory}") + pull * usual) / (F.least(F.col("week"), F.lit(memory or weeks)) + pull), F.lit(LEAST_EXPECTED))
        for memory, pull in WAYS
    ]
    forecasts = pair_histories(counts, weeks).select("week", "country", "disaster_type", "n", F.array(*ways).alias("ways")).checkpoint()
    missed = forecasts.where(F.col("week") < weeks).groupBy("week").agg(
        F.array(*[F.sum(surprise(F.col("ways")[i], F.col("n"))) for i in range(len(ways))]).alias("missed")
    )
    # One row per week and way: small at any number of events.
    past = missed.select(F.explode(F.sequence(F.col("week") + 1, F.lit(weeks))).alias("week"), F.posexplode("missed").alias("way", "missed"))
    best = past.groupBy("week", "way").agg(F.sum("missed").alias("missed")).groupBy("week").agg(F.min_by("way", F.struct("missed", "way")).alias("way"))
    return forecasts.where(F.col("week") > weeks - judged_weeks - 1).join(F.broadcast(best), "week", "left").select(
        F.date_add(F.lit(as_utc(start).date()), F.col("week") * 7).alias("week_start"), "country", "disaster_type",
        F.col("ways")[F.coalesce("way", F.lit(UNTRIED_WAY))].alias("expected_count"),
        F.when(F.col("week") < weeks, F.col("n")).cast("long").alias("actual_count"),
    )
