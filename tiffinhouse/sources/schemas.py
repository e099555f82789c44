"""Schemas for the seven feeds, the label table and the model reply log."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

LONG = LongType()
INTEGER = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
DAY = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
TIMESTAMP = TimestampType()


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Feeds are listed in load order. Fields map to CSV columns by position.
FEED_SCHEMAS = {
    "restaurants": columns(
        id=LONG,
        name=STRING,
        city=STRING,
        rating=STRING,
        rating_count=STRING,
        cost=STRING,
        cuisine=STRING,
        lic_no=STRING,
    ),
    "users": columns(
        user_id=LONG,
        name=STRING,
        email=STRING,
        age=LONG,
        gender=STRING,
        marital_status=STRING,
        occupation=STRING,
        monthly_income=STRING,
        educational_qualifications=STRING,
        family_size=LONG,
    ),
    "food": columns(f_id=STRING, item=STRING, veg_or_non_veg=STRING),
    "menu": columns(menu_id=LONG, r_id=LONG, f_id=STRING, price=LONG),
    "orders": columns(
        order_id=LONG,
        order_timestamp=TIMESTAMP_NTZ,
        order_date=DAY,
        user_id=LONG,
        r_id=LONG,
        restaurant_city=STRING,
        cuisine=STRING,
        payment_method=STRING,
        order_status=STRING,
        items_count=LONG,
        sales_qty=LONG,
        subtotal=LONG,
        discount=LONG,
        delivery_fee=LONG,
        gst=LONG,
        sales_amount=LONG,
        customer_rating=LONG,
        delivery_time_min=LONG,
    ),
    "order_items": columns(
        order_item_id=LONG,
        order_id=LONG,
        r_id=LONG,
        f_id=STRING,
        price=LONG,
        quantity=LONG,
        line_amount=LONG,
    ),
    "reviews": columns(
        review_id=STRING,
        order_id=LONG,
        user_id=LONG,
        restaurant_id=LONG,
        rating=LONG,
        comment=STRING,
        review_date=DAY,
    ),
}

FEEDS = tuple(FEED_SCHEMAS)

# Feeds whose records can be updated by later loads, and therefore have a loaded_at timestamp.
TIMESTAMPED_FEEDS = ("users", "orders", "order_items", "reviews")

LABEL_SCHEMA = columns(
    review_id=STRING,
    sentiment_label=STRING,
    sentiment_score=DOUBLE,
    topic=STRING,
    key_issue=STRING,
    model=STRING,
    enriched_at=TIMESTAMP,
)

TABLE_SCHEMAS = {
    **{
        f"raw_{feed}": (
            StructType([*schema, *columns(loaded_at=TIMESTAMP_NTZ)])
            if feed in TIMESTAMPED_FEEDS
            else schema
        )
        for feed, schema in FEED_SCHEMAS.items()
    },
    "review_enriched": LABEL_SCHEMA,
    "model_replies": columns(
        call_id=LONG,
        review_id=STRING,
        called_at=TIMESTAMP,
        reply=STRING,
        call_error=STRING,
    ),
}
