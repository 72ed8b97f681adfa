"""Schema contracts for the star schema: column names and types, enforced on write."""

_GRAIN = {"date_key": "int", "hour": "int", "product_key": "bigint"}

DECLARED_SCHEMAS = {
    "dim_date": {
        "date_key": "int",
        "ngay": "date",
        "tuan": "int",
        "thang": "int",
        "dow": "int",
    },
    "dim_brand": {"brand_key": "bigint", "brand_id": "bigint", "brand_name": "string"},
    "dim_seller": {
        "seller_key": "bigint",
        "seller_id": "bigint",
        "seller_name": "string",
    },
    "dim_category": {
        "category_key": "bigint",
        "category_id": "bigint",
        "category_name": "string",
    },
    "dim_product": {
        "product_key": "bigint",
        "product_id": "bigint",
        "name": "string",
        "brand_key": "bigint",
        "seller_key": "bigint",
        "category_key": "bigint",
        "url_key": "string",
        "url": "string",
        "is_authentic": "boolean",
        "thumbnail_url": "string",
        "valid_from": "date",
        "valid_to": "date",
        "is_current": "boolean",
    },
    "fact_price_daily": {
        **_GRAIN,
        "price": "bigint",
        "list_price": "bigint",
        "discount": "bigint",
        "discount_rate": "int",
        "rating_average": "double",
        "review_count": "int",
        "quantity_sold": "int",
        "inventory_status": "string",
        "badge_count": "int",
        "page": "int",
    },
    "fact_price_change": {
        **_GRAIN,
        "changed_at": "timestamp_ntz",
        "price_cu": "bigint",
        "price_moi": "bigint",
    },
}
