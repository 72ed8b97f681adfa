"""Land fetched pages in Bronze as one JSON line per listing, preserving every field."""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    floor,
    format_string,
    from_json,
    lit,
    octet_length,
    struct,
    substr,
    to_json,
    when,
    zip_with,
)
from pyspark.sql.types import VariantType

from pricetrail.errors import NoDataError
from pricetrail.functions import dates
from pricetrail.functions.arrays import empty_if_null
from pricetrail.functions.numbers import total
from pricetrail.functions.strict_json import get_value_if_type
from pricetrail.ingest import crawls
from pricetrail.operators.partitioning import crowded_keys
from pricetrail.operators.picks import first_per_key
from pricetrail.sources import layers
from pricetrail.sources.lake import Lake
from pricetrail.sources.literals import create_literal_df
from pricetrail.sources.schemas import BIGINT, PARTITION_COLUMNS, INT, STRING, record
from pricetrail.sources.scratch import materialize

log = logging.getLogger(__name__)

# Longer crawls are split into multiple gzip files so they can be written and read in parallel.
PAGES_PER_FILE = 2_500

_PREVIEW_SCHEMA = record(
    id=BIGINT,
    name=VariantType(),
    price=BIGINT,
    _category_id=BIGINT,
    _page=INT,
    _crawled_at=STRING,
)


@dataclass(frozen=True)
class LandingReport:
    """The number of listings landed and any unresolved category tokens (column `category`)."""

    listings: int
    unknown_tokens: DataFrame


def land_pages(
    lake: Lake,
    responses: DataFrame,
    categories: DataFrame,
    tokens: str | Sequence[str] | None = None,
    hour: str | None = None,
) -> LandingReport:
    """Write each crawl's listings to the Bronze partition for its local day, hour and category.

    `tokens` selects categories by alias or id; 'all' selects every alias in `categories`, and the
    default is every fetched category. `hour` overrides the hour partition value. Only partitions
    that receive rows are overwritten. Raises `NoDataError` if there are no listings to write.
    """
    if hour is not None and not re.fullmatch("[01][0-9]|2[0-3]", hour):
        raise ValueError(f"an hour label is two digits from 00 to 23, not {hour!r}")
    responses = crawls.with_trimmed_category(responses)
    if tokens is None:
        requested = pages = crawls.summarize_page_outcomes(responses)
    else:
        requested = _get_requested_categories(categories, tokens)
        pages = crawls.summarize_page_outcomes(
            responses.join(requested, "category", "left_semi")
        )
    category_ids = crawls.with_category_id(
        requested.select("category").distinct(), categories
    )
    unknown_tokens = category_ids.filter("category_id IS NULL").select("category")
    if examples := unknown_tokens.take(10):
        log.warning(
            "unknown categories, such as %s",
            ", ".join(row.category for row in examples),
        )

    selected_pages = materialize(_select_pages_to_land(pages, categories, hour))
    num_listings, num_pages = selected_pages.agg(total("listings"), count("*")).first()
    if num_listings == 0:
        raise NoDataError("no crawl yielded any listings")
    num_partitions = max(
        lake.spark.sparkContext.defaultParallelism, num_pages // PAGES_PER_FILE
    )
    layers.write_bronze(
        _build_lines_with_metadata(
            _partition_payloads_by_file(responses, selected_pages, num_partitions)
        ),
        lake.bronze,
    )
    log.info("landed %d listings", num_listings)
    return LandingReport(num_listings, unknown_tokens)


def preview_landed_listings(lines: DataFrame) -> DataFrame:
    """Return each Bronze line's crawl metadata, id, name and price, with null on type mismatch."""
    return lines.withColumn("listing", from_json("line", _PREVIEW_SCHEMA)).select(
        *PARTITION_COLUMNS,
        col("listing._category_id").alias("category_id"),
        col("listing._page").alias("page"),
        col("listing._crawled_at").alias("crawled_at"),
        col("listing.id").alias("product_id"),
        get_value_if_type("listing.name", "string").alias("name"),
        "listing.price",
    )


def _get_requested_categories(
    categories: DataFrame, tokens: str | Sequence[str]
) -> DataFrame:
    if isinstance(tokens, str):
        if tokens.strip().lower() == "all":
            return categories.select("category")
        tokens = tokens.split(",")
    trimmed = [(token.strip(" "),) for token in tokens]
    return create_literal_df(categories.sparkSession, trimmed, "category string")


def _select_pages_to_land(
    pages: DataFrame, categories: DataFrame, hour: str | None
) -> DataFrame:
    """Return counted pages of known categories from the latest non-empty crawl per partition."""
    local_time = dates.utc_to_shop_time(dates.parse_utc_timestamp("crawled_at"))
    partition_values = {
        "dt": local_time.cast("date").cast("string"),
        "hour": lit(hour) if hour else format_string("%02d", F.hour(local_time)),
    }
    stops = crawls.with_category_id(crawls.find_crawl_stops(pages), categories)
    eligible_crawls = stops.filter(
        "stop_page > 1 AND category_id IS NOT NULL"
    ).withColumns(partition_values)
    latest_crawls = first_per_key(
        eligible_crawls, PARTITION_COLUMNS, [local_time.desc(), desc("crawled_at")]
    )
    counted_pages = crawls.flag_counted_pages(pages, latest_crawls).filter("counted")
    metadata_columns = ["category_id", "page", "crawled_at"]
    return counted_pages.select(
        *PARTITION_COLUMNS, *metadata_columns, "response_id", "listings"
    )


def _partition_payloads_by_file(
    responses: DataFrame, selected_pages: DataFrame, num_partitions: int
) -> DataFrame:
    """Filter responses to the selected pages and co-locate them by output file in one shuffle.

    Pages with many responses are distributed by response id to avoid skew.
    """
    file_number = floor(col("page") / PAGES_PER_FILE)
    if (is_skewed := crowded_keys(responses, [*crawls.CRAWL_KEY, "page"])) is not None:
        file_number = when(is_skewed, col("response_id")).otherwise(file_number)
    file_key = [*crawls.CRAWL_KEY, "file_number"]
    ids_by_file = (
        selected_pages.withColumn("file_number", file_number)
        .groupBy(*file_key, "dt", "hour", "category_id")
        .agg(collect_list("response_id").alias("response_ids"))
    )
    repartitioned = responses.withColumn("file_number", file_number).repartition(
        num_partitions, *file_key
    )
    return repartitioned.join(ids_by_file, file_key).filter(
        "array_contains(response_ids, response_id)"
    )


def _build_lines_with_metadata(pages: DataFrame) -> DataFrame:
    metadata = struct(
        col("category_id").alias("_category_id"),
        col("page").alias("_page"),
        col("crawled_at").alias("_crawled_at"),
    )
    with_metadata = pages.select(
        *PARTITION_COLUMNS, "payload", to_json(metadata).alias("stamps")
    )
    listings = with_metadata.withColumn(
        "listing", explode(_extract_listing_objects(col("payload")))
    )
    return listings.withColumn("line", _merge_objects(col("listing"), col("stamps")))


def _extract_listing_objects(payload: Column) -> Column:
    """Return `data` elements as compact JSON object strings, wrapping non-objects in `_element`."""
    elements = from_json(payload, crawls.PAYLOAD_SCHEMA)["data"]
    # A string starting with a brace looks like an object, so reparse pages that may contain one.
    needs_reparse = payload.contains('"{') | payload.contains('"\\u007')
    variants = when(needs_reparse, from_json(payload, "data array<variant>")["data"])

    def to_json_object(element: Column, variant: Column) -> Column:
        is_object = (
            element.startswith("{") & get_value_if_type(variant, "string").isNull()
        )
        return when(is_object, element).otherwise(
            to_json(struct(element.alias("_element")))
        )

    return zip_with(elements, empty_if_null(variants), to_json_object)


def _merge_objects(left: Column, right: Column) -> Column:
    """Merge two compact JSON object strings without parsing them."""
    prefix = substr(left.cast("binary"), lit(1), octet_length(left) - 1).cast("string")
    merged = concat(prefix, lit(","), substr(right, lit(2)))
    return when(left == "{}", right).otherwise(merged)
