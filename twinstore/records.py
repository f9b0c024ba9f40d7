"""Declared record schemas of the daily-temperature archive and the ratings data.

The jobs themselves work on any schema and key; these are the ones the
archive uses, kept in one place so that every job binds to the same types.
"""

from pyspark.sql import types as T

# The four readings of a day, in table order.
READINGS = [
    "morningTemperature",
    "afternoonTemperature",
    "eveningTemperature",
    "nightTemperature",
]

# Business key shared by both stores.
KEY = ["station", "date"]

# Everything a row says apart from its store-assigned surrogate key.
PAYLOAD = ["station", "date", *READINGS]

TABLE_ID = "id"
DOCUMENT_ID = "_id"

# Relational record: surrogate id, station code, calendar day, four readings.
DAILY_TEMPERATURE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("station", T.StringType()),
        T.StructField("date", T.DateType()),
        *[T.StructField(r, T.DoubleType()) for r in READINGS],
    ]
)

# Payload without the surrogate key, as copied between stores.
DAILY_PAYLOAD = T.StructType([f for f in DAILY_TEMPERATURE.fields if f.name != "id"])

# Document as held by the collection: the day is stored as an instant.
DOCUMENT = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("station", T.StringType()),
        *[T.StructField(r, T.DoubleType()) for r in READINGS],
        T.StructField("date", T.TimestampType()),
    ]
)

# Ratings table as stored: rated_at is whole seconds since the Unix epoch.
RATING = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("rated_at", T.LongType()),
    ]
)

# Ratings bound to a typed record: rated_at as an instant.
RATING_TYPED = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("rated_at", T.TimestampType()),
    ]
)

RATING_KEY = ["user_id", "movie_id", "rated_at"]
RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]

# Header line of the semicolon-separated rating files.
RATING_FILE_HEADER = "user_id;movie_id;rating;timestamp"

# Header line of the table's CSV export.
TABLE_CSV_HEADER = ",".join(["id", *PAYLOAD])

# User record parsed from the pipe-separated user file.
USER = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("zip", T.StringType()),
    ]
)
