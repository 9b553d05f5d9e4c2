"""Column lists and Spark schemas of the listing and species datasets."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 listing columns, in source order.
LISTING_COLUMNS = [
    "id",
    "name",
    "host_id",
    "host_name",
    "neighbourhood_group",
    "neighbourhood",
    "latitude",
    "longitude",
    "room_type",
    "price",
    "minimum_nights",
    "number_of_reviews",
    "last_review",
    "reviews_per_month",
    "calculated_host_listings_count",
    "availability_365",
]

# The 15 listing columns other than id (a listing's attributes).
LISTING_ATTRIBUTES = [c for c in LISTING_COLUMNS if c != "id"]

_LISTING_TYPES = {
    "id": T.LongType(),
    "name": T.StringType(),
    "host_id": T.LongType(),
    "host_name": T.StringType(),
    "neighbourhood_group": T.StringType(),
    "neighbourhood": T.StringType(),
    "latitude": T.DoubleType(),
    "longitude": T.DoubleType(),
    "room_type": T.StringType(),
    "price": T.LongType(),
    "minimum_nights": T.LongType(),
    "number_of_reviews": T.LongType(),
    "last_review": T.StringType(),
    "reviews_per_month": T.DoubleType(),
    "calculated_host_listings_count": T.LongType(),
    "availability_365": T.LongType(),
}

LISTING_SCHEMA = T.StructType(
    [T.StructField(c, _LISTING_TYPES[c], True) for c in LISTING_COLUMNS]
)


def listing_type(column: str) -> T.DataType:
    """Spark type of one listing column."""
    return _LISTING_TYPES[column]


# The flat species row kept in staging.
SPECIES_COLUMNS = ["name", "height", "weight", "types"]

SPECIES_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), True),
        T.StructField("height", T.LongType(), True),
        T.StructField("weight", T.LongType(), True),
        T.StructField("types", T.StringType(), True),
    ]
)

# The parts of a species response body that the jobs read.
SPECIES_BODY_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), True),
        T.StructField("height", T.LongType(), True),
        T.StructField("weight", T.LongType(), True),
        T.StructField(
            "types",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("slot", T.LongType(), True),
                        T.StructField(
                            "type",
                            T.StructType([T.StructField("name", T.StringType(), True)]),
                            True,
                        ),
                    ]
                )
            ),
            True,
        ),
    ]
)

# Response table of a fetch: one row per key occurrence.
RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("list_id", T.LongType(), True),
        T.StructField("position", T.IntegerType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)
