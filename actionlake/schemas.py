"""Record types of the shop's click-stream, app-start and points-game data."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 fields of one user-action log line, in file order.
ACTION_FIELDS = (
    "date",
    "user_id",
    "session_id",
    "page_id",
    "action_time",
    "search_keyword",
    "click_category_id",
    "click_product_id",
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
    "city_id",
)

# Fields of an action line that must be whole numbers for the line to be usable.
ACTION_NUMERIC_FIELDS = ("user_id", "page_id", "click_category_id", "click_product_id", "city_id")

# Comma-separated id-list fields of an action line.
ACTION_LIST_FIELDS = ("order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids")

# Typed user-action table, as stored after the log has been split into fields.
VISIT_ACTION = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("action_time", T.StringType()),
        T.StructField("search_keyword", T.StringType()),
        T.StructField("click_category_id", T.LongType()),
        T.StructField("click_product_id", T.LongType()),
        T.StructField("order_category_ids", T.StringType()),
        T.StructField("order_product_ids", T.StringType()),
        T.StructField("pay_category_ids", T.StringType()),
        T.StructField("pay_product_ids", T.StringType()),
        T.StructField("city_id", T.LongType()),
    ]
)

# Per-category funnel: clicks, orders and payments.
CATEGORY_FUNNEL = T.StructType(
    [
        T.StructField("category_id", T.StringType()),
        T.StructField("click_count", T.LongType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("pay_count", T.LongType()),
    ]
)

# Text fields of one app-start JSON message, exactly as they are named in the message.
STARTUP_TEXT_FIELDS = ("mid", "uid", "appid", "area", "os", "ch", "logType", "vs")

# Fixed decoding schema of an app-start message.  ``mid`` and ``ts`` are decoded as
# variants so that their JSON types (string, integer, ...) can be checked; the other
# fields are read as text.
STARTUP_JSON = T.StructType(
    [T.StructField("mid", T.VariantType()), T.StructField("ts", T.VariantType())]
    + [T.StructField(name, T.StringType()) for name in STARTUP_TEXT_FIELDS if name != "mid"]
)

# One delivered record of the message queue.
MESSAGE = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# User record of the JSON-lines user file.
USER = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
    ]
)

# Points-game steal record: every column is text, as exported.
STEAL_COLUMNS = (
    "f_id",
    "f_ebean_id",
    "f_thief",
    "f_bestolen",
    "f_bestolennum",
    "f_ratio",
    "f_stealtime",
    "f_ext1",
    "f_ext2",
    "f_ext3",
)
BEAN_STEAL = T.StructType([T.StructField(name, T.StringType()) for name in STEAL_COLUMNS])
