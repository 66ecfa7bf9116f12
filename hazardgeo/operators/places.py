"""Finding and geocoding the places an article names, against a gazetteer.

Entity recognition and remote geocoding are restated as joins:

1. Text (title and description) and gazetteer names are cut into tokens. Every
   run of text tokens as long as some name is equi-joined (broadcast when the
   gazetteer is proven small) with the names spelled out token by token, so
   "NATION_1" never matches inside "NATION_12" and no substring (nested-loop)
   join is needed. Words that names merely contain, such as "of", match nothing.
2. Only whole names, a few per document, are shuffled, once and as spelled in
   the text: their gazetteer rows are looked up again for the occurrences that
   are kept. Dropping occurrences that lie inside a longer
   occurrence of any label (one ranged window: order spans by start ascending
   and length descending; a span is covered when an earlier span ends at or
   after its end) and the final distinct share one partitioning. Only then
   are labels GPE and LOC kept, so an ORG entry such as "Chile Herald" hides
   "Chile".
3. Each name resolves to its best gazetteer row (GPE or LOC with both
   coordinates; highest priority, then smallest address, latitude, longitude).

The articles themselves are never exploded with their other columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardgeo.functions.text import analysis_text, fold_text, fold_text_sql, tokens, tokens_sql
from hazardgeo.sources.tables import broadcast_if_small, is_small

PLACE_LABELS = ("GPE", "LOC")

# Documents whose names one task holds at most, about.
TASK_DOCS = 100_000


def spelled_names(gazetteer: DataFrame, fold: bool = False) -> DataFrame:
    """One row per distinct (name, label): spelling, the name's tokens joined by
    a space, and their number n. With ``fold`` the name is case- and
    accent-folded first (``fold_text``)."""
    spelled = fold_text(F.col("name")) if fold else F.col("name")
    named = gazetteer.select("name", "label").dropDuplicates().select(
        "name", "label", tokens(spelled).alias("toks")
    )
    return named.where(F.size("toks") > 0).select(
        "name", "label", F.size("toks").alias("n"), F.array_join("toks", " ").alias("spelling")
    )


def place_spans(
    docs: DataFrame,
    gazetteer: DataFrame,
    keys: list[str] | tuple[str, ...] = ("article_id",),
    title: str = "title",
    description: str = "description",
    fold: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """(keys..., start, n, name) of every GPE or LOC occurrence that no longer
    occurrence of any label contains; start is the token index from 0 and n
    the token count. Duplicate documents give duplicate rows. With ``fold``
    text and names are compared after ``fold_text`` (any case, accents
    precomposed, decomposed or left out). ``tasks`` is the number of partitions
    that names are dealt to by document, if Spark is not to choose it."""
    keys = list(keys)
    names = spelled_names(gazetteer, fold)
    lengths = sorted(row["n"] for row in names.select("n").distinct().collect())
    if not lengths:
        return docs.select(
            *keys, F.lit(0).alias("start"), F.lit(0).alias("n"), F.lit(None).cast("string").alias("name")
        ).where("false")
    k = lengths[-1]
    text = analysis_text(F.col(title), F.col(description))
    texts = docs.select(*keys, tokens(fold_text(text) if fold else text).alias("toks"))
    starts = texts.select(*keys, "toks", F.posexplode("toks").alias("start", "token"))
    runs = starts.select("*", F.explode(F.array(*map(F.lit, lengths))).alias("n")).where(
        F.col("start") + F.col("n") <= F.size("toks")
    )
    spelling = F.when(F.col("n") == 1, F.col("token")).otherwise(
        F.array_join(F.slice("toks", F.col("start") + 1, F.col("n")), " ")
    )
    # Strictly increasing in (start asc, n desc); equal spans share a value, so
    # the frame "all smaller values" holds only other, earlier spans.
    order_value = F.col("start").cast("long") * (k + 1) + (k - F.col("n"))
    near = F.broadcast if is_small(names) else (lambda table: table)
    matches = runs.select(*keys, order_value.alias("_order"), spelling.alias("spelling")).join(
        near(names.select("spelling").distinct()), "spelling", "left_semi"
    )
    if tasks is not None:
        matches = matches.repartition(tasks, *keys)
    start, n = F.floor(F.col("_order") / (k + 1)).cast("int"), (k - F.col("_order") % (k + 1)).cast("int")
    earlier = (
        Window.partitionBy(*keys)
        .orderBy("_order")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    covered = matches.withColumn("_covered_until", F.max(start + n).over(earlier))
    outermost = covered.where(F.col("_covered_until").isNull() | (F.col("_covered_until") < start + n))
    places = names.where(F.col("label").isin(*PLACE_LABELS)).select("spelling", "name").distinct()
    return outermost.join(near(places), "spelling").select(*keys, start.alias("start"), n.alias("n"), "name")


def place_tasks(docs: DataFrame) -> int | None:
    """Partitions for the names of many documents, so that a task's memory doesn't grow with them.

    None for few documents, whose partitions Spark may merge."""
    tasks = -(-docs.count() // TASK_DOCS)
    configured = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(tasks, configured) if tasks > 10 else None


def extract_locations(
    docs: DataFrame,
    gazetteer: DataFrame,
    keys: list[str] | tuple[str, ...] = ("article_id",),
    title: str = "title",
    description: str = "description",
    tasks: int | None = None,
) -> DataFrame:
    """Distinct (keys..., name) for every GPE or LOC place the text names.

    Text is title and description joined by a space, null parts skipped;
    matching is case-sensitive with no Unicode normalisation. Names are spelled
    as in the gazetteer. Exact duplicate documents give the same rows once.
    """
    keys = list(keys)
    spans = place_spans(docs, gazetteer, keys, title, description, tasks=tasks)
    return spans.select(*keys, "name").dropDuplicates()


def folded_place_mentions(
    docs: DataFrame,
    gazetteer: DataFrame,
    keys: list[str] | tuple[str, ...] = ("article_id",),
) -> DataFrame:
    """Distinct (keys..., name, exact) for every GPE or LOC place the text
    names in any case or accent spelling; exact tells whether case-sensitive
    matching finds the same name too, so rows with exact false are the places
    only folding finds. Both matchers keep their results partitioned by
    document, so the final join adds no shuffle of the texts."""
    keys = list(keys)
    tasks = place_tasks(docs)
    folded = place_spans(docs, gazetteer, keys, fold=True, tasks=tasks).select(*keys, "name").dropDuplicates()
    exact = extract_locations(docs, gazetteer, keys, tasks=tasks).withColumn("exact", F.lit(True))
    return folded.join(exact, [*keys, "name"], "left").select(
        *keys, "name", F.coalesce("exact", F.lit(False)).alias("exact")
    )


def resolved_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """One geocoding winner per name: GPE or LOC with both coordinates, highest
    priority, then smallest address, latitude and longitude."""
    candidates = gazetteer.where(
        F.col("label").isin(*PLACE_LABELS)
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    )
    best = candidates.groupBy("name").agg(
        F.min_by(
            F.struct("latitude", "longitude", "address"),
            F.struct(
                (-F.col("priority").cast("long")).alias("p"),
                "address",
                "latitude",
                "longitude",
            ),
        ).alias("w")
    )
    return best.select("name", "w.latitude", "w.longitude", "w.address")


def geocode_locations(mentions: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Attach coordinates and address to each mention; unresolved names drop out
    alone while the document's other names are kept."""
    return mentions.join(broadcast_if_small(resolved_gazetteer(gazetteer)), "name")


def nest_locations(
    geocoded: DataFrame, keys: list[str] | tuple[str, ...] = ("article_id",)
) -> DataFrame:
    """One row per document with its resolved places as a name-sorted array."""
    keys = list(keys)
    nested = geocoded.groupBy(*keys).agg(
        F.sort_array(
            F.collect_set(F.struct("name", "latitude", "longitude", "address"))
        ).alias("locations")
    )
    return nested.withColumn("location_count", F.size("locations").cast("long"))


def locate(
    docs: DataFrame,
    gazetteer: DataFrame,
    keys: list[str] | tuple[str, ...] = ("article_id",),
) -> DataFrame:
    """Extract, geocode and nest in one plan: (keys..., locations, location_count)."""
    mentions = extract_locations(docs, gazetteer, keys)
    return nest_locations(geocode_locations(mentions, gazetteer), keys)


def distinct_mentions(mentions: DataFrame) -> DataFrame:
    """Per article, its distinct place names sorted in binary order."""
    return (
        mentions.groupBy("article_id")
        .agg(F.sort_array(F.collect_set("name")).alias("names"))
        .withColumn("name_count", F.size("names").cast("long"))
    )


def keep_located(articles: DataFrame, nested: DataFrame) -> DataFrame:
    """Every distinct article with whether it has a resolved place, and how many."""
    ids = articles.select("article_id").distinct()
    return ids.join(nested.select("article_id", "location_count"), "article_id", "left").select(
        "article_id",
        F.col("location_count").isNotNull().alias("located"),
        F.coalesce("location_count", F.lit(0)).cast("long").alias("location_count"),
    )


def ungeocoded_mentions(mentions: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Names found in text that no gazetteer row can resolve, with article counts
    and the label of the name's highest-priority row (ties to the smaller label)."""
    resolvable = resolved_gazetteer(gazetteer).select("name")
    missing = mentions.join(broadcast_if_small(resolvable), "name", "left_anti")
    counts = missing.groupBy("name").agg(
        F.countDistinct("article_id").cast("long").alias("article_count")
    )
    labels = gazetteer.groupBy("name").agg(
        F.min_by(
            "label", F.struct((-F.col("priority").cast("long")).alias("p"), "label")
        ).alias("label")
    )
    return counts.join(broadcast_if_small(labels), "name", "left").select(
        "name", "label", "article_count"
    )


def gazetteer_coverage(mentions: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Articles naming each resolvable gazetteer place, zero included."""
    resolvable = resolved_gazetteer(gazetteer).select("name")
    counts = mentions.groupBy("name").agg(
        F.countDistinct("article_id").alias("article_count")
    )
    return resolvable.join(counts, "name", "left").select(
        "name", F.coalesce("article_count", F.lit(0)).cast("long").alias("article_count")
    )


# ---- the same results in SQL (DuckDB) --------------------------------------------------


def place_mentions_sql(docs: str, fold: bool = False) -> str:
    """(doc, name) of every GPE or LOC gazetteer name a document names.

    ``docs`` yields (doc, title, description). Every token run is compared with
    every gazetteer token sequence of the same length, and an occurrence
    strictly inside a longer occurrence of any label is dropped before labels
    are filtered. With ``fold`` text and names are lower-cased and stripped of
    accents first.
    """
    text = "concat_ws(' ', title, description)"
    name = "name"
    if fold:
        text, name = fold_text_sql(text), fold_text_sql(name)
    return f"""
WITH docs AS ({docs}),
     toks AS (SELECT DISTINCT doc, {tokens_sql(text)} AS t FROM docs),
     g AS (SELECT name, label, array_to_string(tk, ' ') AS key, len(tk) AS n
           FROM (SELECT DISTINCT name, label, {tokens_sql(name)} AS tk FROM gazetteer) WHERE len(tk) > 0),
     lens AS (SELECT DISTINCT n FROM g),
     starts AS (SELECT doc, t, unnest(generate_series(1, len(t))) AS i FROM toks),
     grams AS (SELECT doc, i AS start, lens.n AS n, array_to_string(t[i : i + lens.n - 1], ' ') AS key
               FROM starts CROSS JOIN lens WHERE i + lens.n - 1 <= len(t)),
     m AS (SELECT DISTINCT grams.doc, grams.start, grams.n, g.name, g.label
           FROM grams JOIN g ON g.key = grams.key),
     kept AS (SELECT * FROM m WHERE NOT EXISTS (
                SELECT 1 FROM m o WHERE o.doc = m.doc AND o.start <= m.start
                AND o.start + o.n >= m.start + m.n AND o.n > m.n))
SELECT DISTINCT doc, name FROM kept WHERE label IN ('GPE', 'LOC')
"""


RESOLVED_GAZETTEER_SQL = """
SELECT name, latitude, longitude, address
FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY priority DESC, address ASC NULLS FIRST,
                                   latitude, longitude) AS rn
      FROM gazetteer WHERE label IN ('GPE', 'LOC') AND latitude IS NOT NULL AND longitude IS NOT NULL)
WHERE rn = 1
"""

ARTICLE_DOCS_SQL = "SELECT article_id AS doc, title, description FROM articles"

EXTRACT_LOCATIONS_SQL = f"""
SELECT doc AS article_id, name FROM ({place_mentions_sql(ARTICLE_DOCS_SQL)})
"""

FOLDED_PLACE_MENTIONS_SQL = f"""
SELECT f.doc AS article_id, f.name, e.doc IS NOT NULL AS exact
FROM ({place_mentions_sql(ARTICLE_DOCS_SQL, fold=True)}) f
LEFT JOIN ({place_mentions_sql(ARTICLE_DOCS_SQL)}) e ON e.doc = f.doc AND e.name = f.name
"""

DISTINCT_MENTIONS_SQL = f"""
SELECT article_id, list(name ORDER BY name) AS names, CAST(count(*) AS BIGINT) AS name_count
FROM ({EXTRACT_LOCATIONS_SQL}) GROUP BY article_id
"""

GEOCODE_LOCATIONS_SQL = f"""
SELECT m.article_id, m.name, r.latitude, r.longitude, r.address
FROM ({EXTRACT_LOCATIONS_SQL}) m JOIN ({RESOLVED_GAZETTEER_SQL}) r ON r.name = m.name
"""

NEST_LOCATIONS_SQL = f"""
SELECT article_id,
       list({{'name': name, 'latitude': latitude, 'longitude': longitude, 'address': address}}
            ORDER BY name) AS locations,
       CAST(count(*) AS BIGINT) AS location_count
FROM ({GEOCODE_LOCATIONS_SQL}) GROUP BY article_id
"""

KEEP_LOCATED_SQL = f"""
SELECT a.article_id, n.article_id IS NOT NULL AS located,
       CAST(coalesce(n.location_count, 0) AS BIGINT) AS location_count
FROM (SELECT DISTINCT article_id FROM articles) a
LEFT JOIN ({NEST_LOCATIONS_SQL}) n ON n.article_id = a.article_id
"""

GAZETTEER_COVERAGE_SQL = f"""
SELECT r.name, CAST(count(DISTINCT m.article_id) AS BIGINT) AS article_count
FROM ({RESOLVED_GAZETTEER_SQL}) r LEFT JOIN ({EXTRACT_LOCATIONS_SQL}) m ON m.name = r.name
GROUP BY r.name
"""

UNGEOCODED_MENTIONS_SQL = f"""
WITH labels AS (SELECT name, label FROM (
        SELECT name, label, row_number() OVER (PARTITION BY name ORDER BY priority DESC, label) AS rn
        FROM gazetteer) WHERE rn = 1)
SELECT m.name, any_value(l.label) AS label, CAST(count(DISTINCT m.article_id) AS BIGINT) AS article_count
FROM ({EXTRACT_LOCATIONS_SQL}) m LEFT JOIN labels l ON l.name = m.name
WHERE m.name NOT IN (SELECT name FROM ({RESOLVED_GAZETTEER_SQL}))
GROUP BY m.name
"""


def located_sql(docs: str) -> str:
    """(doc, locations) for the documents of ``docs`` (doc, title, description)
    with at least one resolved place, locations sorted by name."""
    return f"""
SELECT m.doc, list({{'name': m.name, 'latitude': r.latitude, 'longitude': r.longitude,
                    'address': r.address}} ORDER BY m.name) AS locations
FROM ({place_mentions_sql(docs)}) m JOIN ({RESOLVED_GAZETTEER_SQL}) r ON r.name = m.name
GROUP BY m.doc
"""
