"""Data quality checks for the listings."""

from pricetrail.quality.checks import (
    Check,
    accepted_values,
    functional_dependency,
    not_null,
)

# Accepted values for the shop's inventory_status field.
KNOWN_STATUSES = ("available", "out_of_stock", "discontinued")

AVAILABLE_HAS_PRICE = Check(
    "available_has_price", not_null("price"), where="inventory_status = 'available'"
)

STATUS_KNOWN = Check(
    "status_known",
    accepted_values("inventory_status", KNOWN_STATUSES),
    measure="sum(n_records)",
    warn_if="> 100",
    error_if="> 10000",
)

SEVERITY_CHECKS = (
    Check("price_present", not_null("price"), warn_if="> 0", error_if="> 1000"),
    Check(
        "seller_present",
        not_null("seller_id"),
        where="price > 0",
        limit=100,
        warn_if="> 10",
        error_if="> 99",
    ),
    STATUS_KNOWN,
    Check(
        "sku_one_product",
        functional_dependency("sku", "product_id"),
        warn_if="> 50",
        error_if="> 5000",
    ),
    Check("list_price_present", not_null("list_price")),
)
