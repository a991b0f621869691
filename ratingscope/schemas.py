"""Declared schemas of the raw feeds, the nested entries and the flat outputs.

Every feed is read with one of these schemas, never by inference: an empty or
partial feed then still has the right columns, and a field that a file lacks
reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Keys of the business feed's `attributes` object, in delivery order.
BUSINESS_ATTRIBUTE_KEYS = [
    "BusinessAcceptsCreditCards", "RestaurantsTakeOut", "RestaurantsDelivery", "NoiseLevel",
    "Alcohol", "WiFi", "RestaurantsPriceRange2", "GoodForKids", "OutdoorSeating",
    "ByAppointmentOnly", "BusinessParking",
]
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

BUSINESS_FEED = _struct(
    ("business_id", S), ("name", S), ("address", S), ("city", S), ("state", S),
    ("postal_code", S), ("latitude", D), ("longitude", D), ("stars", D),
    ("review_count", L), ("is_open", L),
    ("attributes", _struct(*[(k, S) for k in BUSINESS_ATTRIBUTE_KEYS])),
    ("categories", S),
    ("hours", _struct(*[(d, S) for d in WEEKDAYS])),
)

USER_FEED = _struct(
    ("user_id", S), ("name", S), ("review_count", L), ("yelping_since", S),
    ("useful", L), ("funny", L), ("cool", L), ("elite", S), ("friends", S), ("fans", L),
    ("average_stars", D),
    *[(f"compliment_{k}", L) for k in
      ["hot", "more", "profile", "cute", "list", "note", "plain", "cool", "funny", "writer", "photos"]],
)

REVIEW_FEED = _struct(
    ("review_id", S), ("user_id", S), ("business_id", S), ("stars", D),
    ("useful", L), ("funny", L), ("cool", L), ("text", S), ("date", S),
)

TIP_FEED = _struct(
    ("user_id", S), ("business_id", S), ("text", S), ("date", S), ("compliment_count", L),
)

CHECKIN_FEED = _struct(("business_id", S), ("date", S))

FEED_LINE = _struct(("line_id", L), ("file_path", S), ("line_no", L), ("line", S))

SEARCH_REQUEST = _struct(
    ("request_id", L), ("query_text", S), ("fuzziness", T.IntegerType()), ("top_k", T.IntegerType()),
)

# Feed kinds as the loader names them, and the schema each kind is parsed with.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "BUSINESS": BUSINESS_FEED,
    "CHECKIN": CHECKIN_FEED,
    "REVIEW": REVIEW_FEED,
    "USER": USER_FEED,
    "TIP": TIP_FEED,
}

# Stored table names of the feeds and of the landing and search inputs.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "business": BUSINESS_FEED,
    "reviewer": USER_FEED,
    "review": REVIEW_FEED,
    "tip": TIP_FEED,
    "checkin": CHECKIN_FEED,
    "feed_line": FEED_LINE,
    "search_request": SEARCH_REQUEST,
}

# Entry structs kept in the nested datasets.
BUSINESS_ENTRY = _struct(
    ("business_id", S), ("name", S), ("city", S), ("state", S), ("categories", S), ("star_rating", D),
)
REVIEW_ENTRY = _struct(
    ("business_id", S), ("user_id", S), ("review_id", S), ("timestamp", T.TimestampNTZType()),
    ("star_rating", D), ("text", S),
)
TIP_ENTRY = _struct(("business_id", S), ("user_id", S), ("text", S), ("timestamp", T.TimestampNTZType()))
CHECKIN_ENTRY = _struct(("business_id", S), ("timestamps", S))
USER_ENTRY = _struct(("user_id", S), ("name", S), ("review_count", L), ("average_rating", D))

BUSINESS_DATASET = _struct(
    ("business_id", S),
    ("BUSINESS", T.ArrayType(BUSINESS_ENTRY)),
    ("REVIEW", T.ArrayType(REVIEW_ENTRY)),
    ("TIP", T.ArrayType(TIP_ENTRY)),
    ("CHECKIN", T.ArrayType(CHECKIN_ENTRY)),
)
USER_DATASET = _struct(
    ("user_id", S),
    ("USER", T.ArrayType(USER_ENTRY)),
    ("REVIEW", T.ArrayType(REVIEW_ENTRY)),
    ("TIP", T.ArrayType(TIP_ENTRY)),
)
BUSINESS_FEATURES = _struct(
    ("business_id", S), ("num_checkins", L), ("num_tips", L), ("num_reviews", L),
    ("good_review_count", L), ("business_name", S), ("state", S), ("city", S),
    ("is_rfn", T.BooleanType()),
)
BUSINESS_COORDINATES = _struct(("business_id", S), ("latitude", D), ("longitude", D), ("filled", T.BooleanType()))
USER_FEATURES = _struct(("user_id", S), ("num_tips", L), ("num_reviews", L), ("good_review_count", L))
