"""Column names and Spark types of the shop's tables."""

from pyspark.sql import types as T

# The six event columns, in file order.
EVENT_COLUMNS = ["event_time", "event_type", "product_id", "price", "user_id", "user_session"]

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_session", T.StringType()),
    ]
)

# Catalogue record columns; a product may have several records.
ITEM_COLUMNS = ["product_id", "category_id", "category_code", "brand"]

ITEM_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.IntegerType()),
        T.StructField("category_id", T.DecimalType(20, 0)),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
    ]
)

# The enriched event: a cleaned event plus its product's attributes;
# user_session is called session from here on.
ENRICHED_COLUMNS = [
    "event_time",
    "event_type",
    "product_id",
    "price",
    "user_id",
    "session",
    "category_id",
    "category_code",
    "brand",
]

# Text limits of the standard tables.
EVENT_TYPE_MAX_LENGTH = 20
CATEGORY_CODE_MAX_LENGTH = 100
BRAND_MAX_LENGTH = 20
PRODUCT_ID_MIN = 0
PRODUCT_ID_MAX = 9_999_999

# Revenue sums keep two decimals and room for very many rows.
SUM_TYPE = T.DecimalType(20, 2)

# Event types the reports name.
VIEW = "view"
CART = "cart"
REMOVE_FROM_CART = "remove_from_cart"
PURCHASE = "purchase"
