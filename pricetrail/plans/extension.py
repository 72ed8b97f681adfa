"""Incremental warehouse loads that add new crawl days without rereading earlier ones.

Each model needs only one narrow row of prior state per key: a product's last price, the listing
used for its snapshot, or the name of a brand, seller or category. A digest is a checkpoint of those
rows for all days before a cutoff date, along with the test failure counts for those days. Running
the regular models on a digest plus later days gives the same tables and test results as a rebuild.

Each Silver day has a fingerprint. A run starts from the latest digest before the earliest day whose
fingerprint has changed. Digests are retained for recent runs and for each month, so a late
correction only reprocesses from the start of its month instead of the whole history.
"""

from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from pricetrail.concurrency import run_together
from pricetrail.functions.dates import date_key, timestamp_ntz_literal
from pricetrail.functions.keys import content_checksum
from pricetrail.history import products
from pricetrail.operators.picks import first_per_key
from pricetrail.operators.snapshots import SnapshotSpec
from pricetrail.plans.warehouse_steps import DIGESTS, store_test_results
from pricetrail.quality.suite import WAREHOUSE_TESTS, build_test_results, count_failures
from pricetrail.sources import layers
from pricetrail.sources.lake import Lake
from pricetrail.warehouse import dimensions, staging, star
from pricetrail.warehouse.raw import RAW_LISTINGS

RECENT_DIGESTS = 7

_LAST_PRICE = ("product_id", "dt", "hour", "category_slug", "price")


def extend_warehouse(
    lake: Lake,
    day: date,
    snapshot_time: datetime,
    listings: DataFrame | None = None,
    spec: SnapshotSpec = products.PRODUCT_SNAPSHOT,
) -> None:
    """Incrementally snapshot, model and test Silver, or `listings`, always treating `day` as new.

    Silver days are fingerprinted from file metadata without opening the files, whereas `listings`
    must be scanned. No raw copy of Silver is stored, and any copy left by a full run is truncated
    to prevent stale reads.
    """
    lake.table(RAW_LISTINGS).truncate()
    digests = lake.table(DIGESTS, partition_by="before")
    fingerprints = _get_day_fingerprints(lake, listings)
    stored_fingerprints = digests.notes.get("stamps", {})
    # A snapshot reassigns same-day readings to new versions, so that date is not final either.
    cutoff = min(str(snapshot_time.date()), max(fingerprints, default=str(day)))
    reprocess_from = min(
        cutoff,
        str(day),
        *(dt for dt, _ in fingerprints.items() ^ stored_fingerprints.items())
    )
    digest_failures = {
        dt: counts
        for dt, counts in digests.notes.get("failures", {}).items()
        if dt <= reprocess_from
    }
    since = date.fromisoformat(max(digest_failures, default=str(date.min)))

    recent_df = staging.staged_listings(_listings_since(lake, listings, since))
    prior_digest = digests.read({str(since)}) if digest_failures else None
    inputs = _build_model_inputs(recent_df, prior_digest)
    source = products.build_snapshot_source(inputs["products"], spec)
    history = (
        products.get_product_history(lake, spec)
        .take_snapshot(source, snapshot_time)
        .read()
    )
    if (
        prior_digest is not None
        and spec.closes_absent
        and _has_backdated_version(history, prior_digest, snapshot_time)
    ):
        digests.truncate()
        extend_warehouse(lake, day, snapshot_time, listings, spec)
        return

    full_models = star.build_dimensions(lake, inputs["names"], history) | {
        "product_history": history
    }
    incremental_models = star.build_facts(lake, inputs["prices"], history, since)
    readings = staging.price_readings(recent_df).withColumn("date_key", date_key("dt"))

    finalized_failures, other_failures = _count_failures_by_cutoff(
        lake, full_models, incremental_models | {"stg_price_readings": readings}, cutoff
    )
    finalized_failures.update(digest_failures.get(str(since), {}))
    total_failures = {
        test: count + finalized_failures[test] for test, count in other_failures.items()
    }
    store_test_results(lake, build_test_results(lake.spark, total_failures))

    retained_dates = _select_retained_digests(digest_failures.keys() - {cutoff})
    new_digest = _build_digest(
        _build_model_inputs(recent_df.filter(col("dt") < cutoff), prior_digest)
    )
    digests.replace(
        digests.partitions - retained_dates,
        new_digest.withColumn("before", lit(cutoff)),
        {
            "stamps": fingerprints,
            "failures": {dt: digest_failures[dt] for dt in retained_dates}
            | {cutoff: finalized_failures},
        },
    )


def _get_day_fingerprints(lake: Lake, listings: DataFrame | None) -> dict[str, str]:
    if listings is not None:
        return dict(listings.groupBy("dt").agg(content_checksum("*")).collect())
    partitions_df = layers.compute_partition_fingerprints(
        lake.spark, lake.silver, per_day=True
    )
    return {
        partition.removeprefix("dt="): fingerprint
        for partition, fingerprint in partitions_df.collect()
    }


def _listings_since(lake: Lake, listings: DataFrame | None, since: date) -> DataFrame:
    if listings is None:
        return layers.read_clustered_by_category(
            layers.read_silver_since(lake.spark, lake.silver, since)
        )
    return listings.filter(col("dt") >= str(since))


def _has_backdated_version(
    history: DataFrame, prior_digest: DataFrame, snapshot_time: datetime
) -> bool:
    """Check whether this snapshot created the first version of a product already in the digest.

    A first version applies retroactively to the days the digest covers. This can only happen when
    snapshots include just the latest day's products.
    """
    first_versions = history.groupBy("product_id").agg(
        F.min("valid_from").alias("first_from")
    )
    new_products = first_versions.filter(
        col("first_from") == timestamp_ntz_literal(snapshot_time)
    )
    return not prior_digest.join(new_products, "product_id", "left_semi").isEmpty()


def _build_model_inputs(
    staged_df: DataFrame, prior_digest: DataFrame | None
) -> star.Models:
    """Build the snapshot, dimension and fact inputs from staged listings and any prior digest."""
    inputs = {
        "products": staged_df.select(*products.CANONICAL_LISTING_COLUMNS),
        "names": dimensions.extract_name_observations(staged_df),
        "prices": staged_df,
    }
    if prior_digest is None:
        return inputs
    return {
        kind: df.unionByName(prior_digest.filter(col("kind") == kind), True).select(
            *df.columns
        )
        for kind, df in inputs.items()
    }


def _build_digest(inputs: star.Models) -> DataFrame:
    """Reduce the inputs to the rows that later incremental runs need, tagged by `kind`."""
    prices = inputs["prices"].select(*_LAST_PRICE).filter("product_id IS NOT NULL")
    newest_first = [desc("dt"), desc("hour"), "category_slug"]
    dfs_by_kind = {
        "products": products.select_canonical_listings(inputs["products"]),
        "names": dimensions.get_latest_names(inputs["names"]),
        "prices": first_per_key(prices, "product_id", newest_first),
    }
    tagged_dfs = (df.withColumn("kind", lit(kind)) for kind, df in dfs_by_kind.items())
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def _count_failures_by_cutoff(
    lake: Lake, full_models: star.Models, incremental_models: star.Models, cutoff: str
) -> list[Counter]:
    """Count failures per test, separately for incremental rows before `cutoff` and all others."""
    is_before_cutoff = col("date_key") < int(cutoff.replace("-", ""))
    finalized_models = {
        name: df.filter(is_before_cutoff) for name, df in incremental_models.items()
    }
    other_models = full_models | {
        name: df.filter(~is_before_cutoff) for name, df in incremental_models.items()
    }
    suites = [
        partial(
            count_failures, models, {name: WAREHOUSE_TESTS[name] for name in models}
        )
        for models in (finalized_models, other_models)
    ]
    return run_together(lake.spark, suites)


def _select_retained_digests(dates: Iterable[str]) -> set[str]:
    """Return the digest dates to retain: the most recent ones and the first of each month."""
    newest_first = sorted(dates, reverse=True)
    return {
        *newest_first[:RECENT_DIGESTS],
        *{day[:7]: day for day in newest_first}.values(),
    }
