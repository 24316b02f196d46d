"""Declared schemas of the raw exports and of the warehouse tables.

Raw exports keep the shapes their producers deliver (numbers as bigint or double, times as
strings). Warehouse tables carry the narrowed, typed columns the analyses read.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The eleven compliment counters of a user account, in export order.
COMPLIMENTS = [
    "compliment_hot", "compliment_more", "compliment_profile", "compliment_cute",
    "compliment_list", "compliment_note", "compliment_plain", "compliment_cool",
    "compliment_funny", "compliment_writer", "compliment_photos",
]

RAW_BUSINESS = _struct(
    ("business_id", StringType()), ("name", StringType()), ("address", StringType()),
    ("city", StringType()), ("state", StringType()), ("postal_code", StringType()),
    ("latitude", DoubleType()), ("longitude", DoubleType()), ("stars", DoubleType()),
    ("review_count", LongType()), ("is_open", LongType()),
    ("attributes", MapType(StringType(), StringType())), ("categories", StringType()),
    ("hours", MapType(StringType(), StringType())),
)

RAW_USERS = _struct(
    ("user_id", StringType()), ("name", StringType()), ("review_count", LongType()),
    ("member_since", StringType()), ("useful", LongType()), ("funny", LongType()),
    ("cool", LongType()), ("elite", StringType()), ("friends", StringType()),
    ("fans", LongType()), ("average_stars", DoubleType()),
    *[(c, LongType()) for c in COMPLIMENTS],
)

RAW_REVIEWS = _struct(
    ("review_id", StringType()), ("user_id", StringType()), ("business_id", StringType()),
    ("stars", DoubleType()), ("useful", LongType()), ("funny", LongType()), ("cool", LongType()),
    ("text", StringType()), ("date", StringType()),
)

LANDING_LINES = _struct(
    ("file_path", StringType()), ("file_name", StringType()), ("offset", LongType()),
    ("body", StringType()), ("arrived_at", TimestampNTZType()),
)

TAGGED_SENTENCES = _struct(
    ("sentence_id", LongType()), ("tokens", ArrayType(StringType())),
    ("tags", ArrayType(StringType())), ("split", StringType()),
)

LEXICON = _struct(("term", StringType()), ("kind", StringType()), ("polarity", IntegerType()))

WORD_VECTORS = _struct(("word", StringType()), ("vector", ArrayType(FloatType())))

HOLIDAYS = _struct(("holiday_date", DateType()), ("name", StringType()))

RAW_SCHEMAS = {
    "raw_business": RAW_BUSINESS,
    "raw_users": RAW_USERS,
    "raw_reviews": RAW_REVIEWS,
    "landing_lines": LANDING_LINES,
    "tagged_sentences": TAGGED_SENTENCES,
    "lexicon": LEXICON,
    "word_vectors": WORD_VECTORS,
    "holidays": HOLIDAYS,
}

# Prepared (cleaned) tables: raw values, renamed and typed where the cleaning step says so.
BUSINESS_COLUMNS = [
    "business_id", "name", "address", "city", "state", "postal_code",
    "latitude", "longitude", "stars", "review_count",
]

PREPARED_BUSINESS = _struct(
    ("business_id", StringType()), ("name", StringType()), ("address", StringType()),
    ("city", StringType()), ("state", StringType()), ("postal_code", StringType()),
    ("latitude", DoubleType()), ("longitude", DoubleType()), ("stars", DoubleType()),
    ("review_count", LongType()),
)

PREPARED_CATEGORIES = _struct(("business_id", StringType()), ("category", StringType()))

PREPARED_REVIEWS = _struct(
    ("review_id", StringType()), ("user_id", StringType()), ("business_id", StringType()),
    ("stars", IntegerType()), ("useful", LongType()), ("funny", LongType()), ("cool", LongType()),
    ("review_ts", TimestampNTZType()),
)

PREPARED_USERS = _struct(
    ("user_id", StringType()), ("name", StringType()), ("review_count", LongType()),
    ("joined_at", TimestampNTZType()), ("useful", LongType()), ("funny", LongType()),
    ("cool", LongType()), ("fans", LongType()), ("average_stars", DoubleType()),
    *[(c, LongType()) for c in COMPLIMENTS],
)

# Warehouse tables: narrowed integers, sized decimals, generated category ids.
WAREHOUSE_BUSINESS = _struct(
    ("business_id", StringType()), ("name", StringType()), ("address", StringType()),
    ("city", StringType()), ("state", StringType()), ("postal_code", StringType()),
    ("latitude", DoubleType()), ("longitude", DoubleType()), ("stars", DoubleType()),
    ("review_count", IntegerType()), ("is_open", IntegerType()),
)

WAREHOUSE_USERS = _struct(
    ("user_id", StringType()), ("name", StringType()), ("review_count", IntegerType()),
    ("joined_at", TimestampNTZType()), ("useful", IntegerType()), ("funny", IntegerType()),
    ("cool", IntegerType()), ("fans", IntegerType()), ("average_stars", DecimalType(3, 2)),
    *[(c, IntegerType()) for c in COMPLIMENTS],
)

WAREHOUSE_REVIEWS = _struct(
    ("review_id", StringType()), ("user_id", StringType()), ("business_id", StringType()),
    ("stars", IntegerType()), ("useful", IntegerType()), ("funny", IntegerType()),
    ("cool", IntegerType()), ("review_ts", TimestampNTZType()),
)

WAREHOUSE_CATEGORIES = _struct(
    ("id", LongType()), ("business_id", StringType()), ("category", StringType()),
)

ANNOTATIONS = _struct(
    ("business_id", StringType()), ("annotation", StringType()), ("sentiment", StringType()),
)

DATES = _struct(
    ("date_id", IntegerType()), ("year", IntegerType()), ("month", IntegerType()),
    ("day", IntegerType()), ("is_holiday", BooleanType()),
)

# Width limits (characters) and exact numeric types of the warehouse columns.
WIDTH_LIMITS = {
    "business": {"business_id": 22, "name": 54, "address": 80, "city": 24, "state": 2,
                 "postal_code": 5},
    "categories": {"category": 32},
    "users": {"user_id": 22, "name": 60},
}
DECIMAL_LIMITS = {
    "business": {"stars": (2, 1), "latitude": (10, 7), "longitude": (10, 7)},
    "users": {"average_stars": (3, 2)},
}

__all__ = [name for name in dir() if name.isupper()] + [
    "ArrayType", "BooleanType", "DateType", "DecimalType", "DoubleType", "FloatType",
    "IntegerType", "LongType", "StringType", "StructField", "StructType", "TimestampNTZType",
    "TimestampType",
]
