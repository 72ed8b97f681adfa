"""Explicit schemas for the lake's datasets, which avoid schema inference on every read."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING, BOOLEAN = StringType(), BooleanType()
DATE, TIME = DateType(), TimestampNTZType()


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of the schema, appending new fields and overriding types of existing ones."""
    return record(**{**{field.name: field.dataType for field in schema}, **fields})


# Bronze and Silver partition columns: local date, local hour and crawled category.
PARTITION_COLUMNS = ("dt", "hour", "category")

# Tracking attributes that the shop attaches to a listing.
TRACKING = record(
    is_authentic=INT,
    primary_category_name=STRING,
    category_l1_name=STRING,
    category_l2_name=STRING,
    seller_type=STRING,
)

# One Bronze record: fields from the shop's listing API, then three ingestion metadata fields.
LISTING = record(
    id=BIGINT,
    sku=STRING,
    name=STRING,
    url_key=STRING,
    brand_name=STRING,
    price=BIGINT,
    list_price=BIGINT,
    original_price=BIGINT,
    discount=BIGINT,
    discount_rate=INT,
    rating_average=DOUBLE,
    review_count=INT,
    quantity_sold=record(text=STRING, value=BIGINT),
    seller_id=BIGINT,
    inventory_status=STRING,
    thumbnail_url=STRING,
    badges_new=ArrayType(record(code=STRING, text=STRING)),
    visible_impression_info=record(amplitude=TRACKING),
    _category_id=BIGINT,
    _page=INT,
    _crawled_at=STRING,
)

SILVER = record(
    product_id=BIGINT,
    sku=STRING,
    name=STRING,
    url_key=STRING,
    url=STRING,
    price=BIGINT,
    list_price=BIGINT,
    discount=BIGINT,
    discount_rate=INT,
    rating_average=DOUBLE,
    review_count=INT,
    quantity_sold=BIGINT,
    brand_id=BIGINT,
    brand_name=STRING,
    seller_id=BIGINT,
    seller_name=STRING,
    category_id=BIGINT,
    primary_category_name=STRING,
    inventory_status=STRING,
    is_authentic=BOOLEAN,
    thumbnail_url=STRING,
    badge_count=INT,
    page=INT,
    crawled_at=STRING,
    dt=STRING,
    hour=STRING,
    category=STRING,
)

CRAWL_CATEGORIES = record(category_id=BIGINT, category=STRING)

LISTING_PAGES = record(
    response_id=BIGINT,
    crawled_at=STRING,
    category_token=STRING,
    page=INT,
    http_status=INT,
    payload=STRING,
)

BRONZE_LINES = record(line_id=BIGINT, file_path=STRING, line=STRING)

PRODUCT_HISTORY = record(
    scd_id=STRING,
    product_id=BIGINT,
    sku=STRING,
    name=STRING,
    url_key=STRING,
    url=STRING,
    brand_id=BIGINT,
    brand_name=STRING,
    seller_id=BIGINT,
    seller_name=STRING,
    category_id=BIGINT,
    category_name=STRING,
    is_authentic=BOOLEAN,
    thumbnail_url=STRING,
    updated_at=TIME,
    valid_from=TIME,
    valid_to=TIME,
)

PRICE_FEED = record(
    update_id=BIGINT,
    product_id=BIGINT,
    dt=DATE,
    hour=INT,
    price=BIGINT,
    list_price=BIGINT,
    quantity_sold=BIGINT,
    inventory_status=STRING,
    crawled_at=TIME,
    is_flash_deal=BOOLEAN,
    received_at=TIME,
)

SALE_CALENDAR = record(
    sale_id=BIGINT, sale_name=STRING, first_day=DATE, last_day=DATE, announced_on=DATE
)
