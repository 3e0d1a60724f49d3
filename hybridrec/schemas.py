"""Declared schemas of the recommender's tables.

Ids are 64-bit integers throughout.  Snapshot times are epoch seconds; feed
and request times are timestamps.
"""

from pyspark.sql import types as T

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
])

MOVIES = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RATING_FEED = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

RATING_UPLOADS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("ts", T.StringType()),
])

REC_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("user_ref", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

FACTORS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])

# One stored or served recommendation.  ``rating`` is the model score for
# collaborative rows and null for content-based rows.
RECOMMENDATIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("algo", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

TABLES = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "rating_feed": RATING_FEED,
    "rating_uploads": RATING_UPLOADS,
    "rec_requests": REC_REQUESTS,
    "user_factors": FACTORS,
    "item_factors": FACTORS,
}
