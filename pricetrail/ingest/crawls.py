"""Resolve categories, validate responses and find where each crawl of listing pages stops.

A crawl is one category in one run. Its pages are counted from page 1 until the first page with no
valid response. A valid response has status 200 and a non-empty `data` array.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    max_by,
    min_by,
    trim,
    when,
)
from pyspark.sql.types import ArrayType

from pricetrail.functions.casts import numeric_id
from pricetrail.functions.numbers import total
from pricetrail.functions.strict_json import with_json_object
from pricetrail.operators.joins import join_lookup
from pricetrail.operators.partitioning import crowded_keys, ensure_min_parallelism
from pricetrail.sources.schemas import STRING, record
from pricetrail.sources.scratch import materialize

CRAWL_KEY = ("crawled_at", "category")

# Keep each listing as a raw JSON string so that undeclared fields also reach Bronze.
PAYLOAD_SCHEMA = record(data=ArrayType(STRING))


def with_category_id(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add `category_id` from a numeric `category` or an alias lookup, or null if unknown."""
    aliases = categories.groupBy("category").agg(
        F.min("category_id").alias("category_id")
    )
    joined = df.join(aliases, "category", "left")
    return joined.withColumn(
        "category_id", coalesce(numeric_id("category"), "category_id")
    )


def with_trimmed_category(responses: DataFrame) -> DataFrame:
    """Add `category` by trimming leading and trailing spaces from `category_token`."""
    return responses.withColumn("category", trim("category_token"))


def summarize_page_outcomes(responses: DataFrame) -> DataFrame:
    """Return one summary row per crawl and requested page, so later steps shuffle no payloads.

    `response_id` and `listings` describe the page's earliest valid response and are null if there
    is none. `failure` is the stop reason its latest response would give if the crawl ended there.
    """
    is_http_ok = col("http_status").eqNullSafe(200)
    responses = ensure_min_parallelism(responses, "response_id")
    parsed = with_json_object(
        responses, "body", "payload", PAYLOAD_SCHEMA, raw_strings=True
    )
    # Reparse only payloads that fail the page schema, to check whether they are JSON objects.
    unparsed_payload = when(is_http_ok & isnull("body"), col("payload"))
    parsed = with_json_object(parsed, "other", unparsed_payload, record())
    is_json = col("body").isNotNull() | col("other").isNotNull()
    num_listings = when(is_http_ok, array_size("body.data"))
    failure = (
        when(~is_http_ok, "http_error").when(~is_json, "not_json").otherwise("empty")
    )
    outcomes = parsed.select(
        *CRAWL_KEY,
        "page",
        "response_id",
        num_listings.alias("listings"),
        failure.alias("failure"),
    )
    valid_response_id = when(col("listings") > 0, col("response_id"))
    return materialize(
        outcomes.groupBy(*CRAWL_KEY, "page").agg(
            count("*").alias("responses"),
            F.min(valid_response_id).alias("response_id"),
            min_by("listings", valid_response_id).alias("listings"),
            max_by("failure", "response_id").alias("failure"),
        )
    )


def find_crawl_stops(pages: DataFrame) -> DataFrame:
    """Return each crawl's `stop_page` (first page from 1 with no valid response) and `stop_reason`.

    The stop page must be page 1, a requested page or the page after one. These candidates are
    aggregated, which avoids sorting an arbitrarily long crawl in a single task.
    """
    candidates = pages.selectExpr(
        *CRAWL_KEY,
        """stack(3,
            bigint(page), response_id IS NOT NULL, failure,
            bigint(page) + 1, false, NULL,
            1L, false, NULL) AS (page, good, failure)""",
    )
    failed_or_missing = (
        candidates.filter("page >= 1")
        .groupBy(*CRAWL_KEY, "page")
        .agg(bool_or("good").alias("good"), F.max("failure").alias("failure"))
        .filter("NOT good")
    )
    return failed_or_missing.groupBy(*CRAWL_KEY).agg(
        F.min("page").cast("int").alias("stop_page"),
        coalesce(min_by("failure", "page"), lit("not_requested")).alias("stop_reason"),
    )


def flag_counted_pages(pages: DataFrame, stops: DataFrame) -> DataFrame:
    """Join pages to the crawls in `stops` and flag those before the stop page as `counted`."""
    joined = join_lookup(pages, stops, CRAWL_KEY, crowded_keys(pages, CRAWL_KEY))
    return joined.withColumn("counted", expr("page >= 1 AND page < stop_page"))


def audit_crawls(responses: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each crawl's response count, listings on counted pages, stop page and stop reason."""
    pages = summarize_page_outcomes(with_trimmed_category(responses))
    crawls = (
        flag_counted_pages(pages, find_crawl_stops(pages))
        .groupBy(*CRAWL_KEY, "stop_page", "stop_reason")
        .agg(
            F.sum("responses").alias("responses"),
            total(when(col("counted"), col("listings"))).alias("listings"),
        )
    )
    return with_category_id(crawls, categories).select(
        *CRAWL_KEY, "category_id", "responses", "listings", "stop_page", "stop_reason"
    )
