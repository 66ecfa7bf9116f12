"""Declared schemas of every table the jobs read or write.

Nothing is inferred at read time: JSON and Parquet inputs are read with these
structs so that a malformed file cannot change a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

SOURCE = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("name", T.StringType())]
)

# One raw article as the news search service returns it.
RAW_ARTICLE_FIELDS = [
    T.StructField("source", SOURCE),
    T.StructField("author", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("urlToImage", T.StringType()),
    T.StructField("publishedAt", T.StringType()),
    T.StructField("content", T.StringType()),
]
RAW_ARTICLE = T.StructType(RAW_ARTICLE_FIELDS)

# The searchable corpus: raw articles plus an id, language and landing time.
CORPUS = T.StructType(
    [T.StructField("article_id", T.LongType())]
    + RAW_ARTICLE_FIELDS
    + [
        T.StructField("language", T.StringType()),
        T.StructField("collected_at", T.TimestampType()),
    ]
)

# A landed keyword-search response.
RESPONSE = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("from_date", T.StringType()),
        T.StructField("to_date", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("totalResults", T.LongType()),
        T.StructField("articles", T.ArrayType(RAW_ARTICLE)),
    ]
)

LOCATION = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("address", T.StringType()),
    ]
)
LOCATIONS = T.ArrayType(LOCATION)

GAZETTEER = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("address", T.StringType()),
        T.StructField("priority", T.IntegerType()),
    ]
)

HAZARD_TERMS = T.StructType(
    [
        T.StructField("keyword_rank", T.LongType()),
        T.StructField("disaster_type", T.StringType()),
    ]
)

# The stored event collection as exported: publication and insert times are text.
EVENT_FIELDS = [
    T.StructField("doc_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("urlToImage", T.StringType()),
    T.StructField("publishedAt", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("disaster_type", T.StringType()),
    T.StructField("locations", LOCATIONS),
    T.StructField("added_to_db", T.StringType()),
]
EVENTS = T.StructType(EVENT_FIELDS)

# The event store adds the corpus article behind each new event; the batch id
# is the store's partition column.
STORE = T.StructType(
    EVENT_FIELDS
    + [
        T.StructField("article_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

PREFERENCES = T.StructType(
    [
        T.StructField("disaster_types", T.ArrayType(T.StringType())),
        T.StructField("regions", T.ArrayType(T.StringType())),
        T.StructField("notification_method", T.StringType()),
    ]
)

SIGNUPS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("preferences", PREFERENCES),
        T.StructField("created_at", T.TimestampType()),
    ]
)

SUBSCRIBERS = T.StructType(
    [
        T.StructField("username", T.StringType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("disaster_types", T.ArrayType(T.StringType())),
        T.StructField("regions", T.ArrayType(T.StringType())),
        T.StructField("notification_method", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# The subscriber table once alert settings were merged in, with the form they came from.
SUBSCRIBER_SETTINGS = T.StructType([*SUBSCRIBERS.fields, T.StructField("form_id", T.LongType())])

ALERT_PREFS = T.StructType(
    [
        T.StructField("form_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("disaster_types", T.ArrayType(T.StringType())),
        T.StructField("regions_text", T.StringType()),
        T.StructField("notification_method", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

# Place names that a reader marked in an article; start and end count characters of the field.
ENTITY_ANNOTATIONS = T.StructType(
    [
        T.StructField("annotation_id", T.LongType()),
        T.StructField("article_id", T.LongType()),
        T.StructField("annotator", T.StringType()),
        T.StructField(
            "spans",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("field", T.StringType()),
                        T.StructField("start", T.LongType()),
                        T.StructField("end", T.LongType()),
                        T.StructField("text", T.StringType()),
                        T.StructField("label", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)

# Rows an ingest or report skipped, with the reason.
QUARANTINE = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
