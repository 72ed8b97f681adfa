"""Audits of the Bronze layer, which is stored raw so that it can be reparsed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    col,
    concat_ws,
    count_if,
    explode,
    from_json,
    isnull,
    struct,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import VariantType

from pricetrail.functions.arrays import empty_if_null
from pricetrail.functions.casts import numeric_id
from pricetrail.functions.columns import evaluate_once
from pricetrail.functions.numbers import total
from pricetrail.functions.strict_json import (
    get_value_if_type,
    with_field_types,
    with_json_object,
)
from pricetrail.ingest.silver import AUTHENTIC_BADGE
from pricetrail.sources.schemas import PARTITION_COLUMNS, LISTING, record
from pricetrail.sources.scratch import materialize
from pricetrail.sources.table import Table

# Two fields outside the listing schema, parsed separately so they cannot mark a line as corrupt.
_UNDECLARED_FIELDS_SCHEMA = record(
    primary_category_path=VariantType(),
    visible_impression_info=record(amplitude=record(is_flash_deal=VariantType())),
)


def audit_parsing(lines: DataFrame, corrupt_lines: Table) -> DataFrame:
    """Count corrupt, duplicate and retained lines per partition.

    Corrupt lines are quarantined unchanged with their `file_path`. Each line is parsed once, and
    only the id of a valid line is retained for the counts.
    """
    is_corrupt = col("listing").isNull()
    parse_results = materialize(
        with_json_object(lines, "listing", "line", LISTING).select(
            *PARTITION_COLUMNS,
            "listing.id",
            is_corrupt.alias("corrupt"),
            when(is_corrupt, struct("file_path", "line")).alias("evidence"),
        )
    )
    corrupt_lines.overwrite(parse_results.filter("corrupt").select("evidence.*"))

    is_valid = ~col("corrupt")
    row_count = col("count")
    product_counts = parse_results.groupBy(*PARTITION_COLUMNS, "corrupt", "id").count()
    return product_counts.groupBy(*PARTITION_COLUMNS).agg(
        total(row_count).alias("bronze_rows"),
        total(when(~is_valid, row_count)).alias("corrupt_rows"),
        total(when(is_valid & isnull("id"), row_count)).alias("null_id_rows"),
        total(when(is_valid, row_count - 1)).alias("duplicates_removed"),
        count_if(is_valid).alias("silver_rows"),
    )


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Count lines per day, top-level field and JSON type to expose upstream schema drift."""
    parsed = with_field_types(lines, "fields", "line")
    # A name may repeat within a line. Strings are deduplicated by hashing, not pairwise comparison.
    typed_names = transform(
        "fields", lambda field: concat_ws(" ", field["type"], field["name"])
    )
    return (
        parsed.select("dt", explode(array_distinct(typed_names)).alias("typed_name"))
        .groupBy("dt", "typed_name")
        .count()
        .selectExpr(
            "dt",
            "substr(typed_name, instr(typed_name, ' ') + 1) AS field_name",
            "substring_index(typed_name, ' ', 1) AS json_type",
            "count AS line_count",
        )
        .withColumn("declared", col("field_name").isin(LISTING.names))
    )


def recover_dropped_fields(lines: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Extract the fields Silver omits from each valid line, alongside `passthrough_columns`."""
    tracking = col("listing.visible_impression_info.amplitude")
    authentic_flag = when(
        tracking["is_authentic"].isin(0, 1), tracking["is_authentic"] == 1
    )
    badge_codes = array_compact(empty_if_null("listing.badges_new.code"))
    category_path = get_value_if_type("extras.primary_category_path", "string")
    is_flash_deal = get_value_if_type(
        "extras.visible_impression_info.amplitude.is_flash_deal", "boolean"
    )
    parsed = with_json_object(lines, "listing", "line", LISTING).filter(
        "listing IS NOT NULL"
    )
    return parsed.withColumn(
        "extras", evaluate_once(from_json("line", _UNDECLARED_FIELDS_SCHEMA))
    ).select(
        *passthrough_columns,
        col("listing.id").alias("product_id"),
        tracking["seller_type"].alias("seller_type"),
        is_flash_deal.alias("is_flash_deal"),
        authentic_flag.alias("flagged_authentic"),
        badge_codes.alias("badge_codes"),
        (authentic_flag != array_contains(badge_codes, AUTHENTIC_BADGE)).alias(
            "authenticity_conflict"
        ),
        numeric_id(substring_index(category_path, "/", -1)).alias("leaf_category_id"),
    )
