"""Command-line interface with one subcommand per job. Exits with status 1 if a job fails."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pricetrail.errors import JobError
from pricetrail.history.products import ATTRIBUTES, CHECK_COLUMNS, PRODUCT_SNAPSHOT
from pricetrail.ingest import compaction, gate, landing, relabel, silver
from pricetrail.operators import incremental
from pricetrail.operators.snapshots import HARD_DELETE_MODES, SnapshotSpec
from pricetrail.plans import runs, warehouse_steps
from pricetrail.plans.steps import exclusive_run
from pricetrail.quality import checks, freshness, grain, listing_checks
from pricetrail.quality.suite import failed_tests
from pricetrail.reports import all_queries
from pricetrail.session import build_session
from pricetrail.sources import files, layers, schemas, seeds
from pricetrail.sources.lake import Lake
from pricetrail.streaming import arrivals, batches, feed, price_changes
from pricetrail.streaming.silver import start_silver_stream
from pricetrail.warehouse.publication import publish_catalog
from pricetrail.warehouse.raw import load_raw_listings

log = logging.getLogger(__name__)

Options = argparse.Namespace
Job = Callable[[SparkSession, Options], None]

FEED_STREAMS = {
    "current-prices": feed.upsert_current_prices,
    "readings": feed.append_first_readings,
    "price-changes": price_changes.maintain_price_changes,
    "monitor": feed.monitor_feed,
    "lag": arrivals.track_lag,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected job and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pricetrail").setLevel(logging.INFO)
    try:
        options.job(build_session(options.master), options)
    except (JobError, ValueError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 0


def _run_landing(spark: SparkSession, options: Options) -> None:
    """Write fetched listing pages as Bronze files."""
    responses = spark.read.schema(schemas.LISTING_PAGES).parquet(options.pages)
    lake = Lake(spark, options.lake)
    categories = _read_categories(spark, options)
    landing.land_pages(lake, responses, categories, options.only, options.hour)


def _run_quality_gate(spark: SparkSession, options: Options) -> None:
    """Fail unless a crawl run's Bronze data meets the completeness thresholds."""
    lake = Lake(spark, options.lake)
    categories = _read_categories(spark, options)
    gate.require_complete_run(
        lake,
        str(options.day),
        options.hour,
        categories,
        _build_gate_thresholds(options),
    )


def _run_silver(spark: SparkSession, options: Options) -> None:
    """Transform one day of Bronze data into Silver."""
    silver.build_silver(Lake(spark, options.lake), str(options.day), options.shop_url)


def _run_compaction(spark: SparkSession, options: Options) -> None:
    """Compact a month's small Silver files per category."""
    plan = compaction.compact_month(
        Lake(spark, options.lake), options.month, options.dry_run
    )
    for group in plan.orderBy("category").toLocalIterator():
        log.info(
            "%s: %d files, %d rows", group.category, group.source_files, group.row_count
        )


def _run_relabel(spark: SparkSession, options: Options) -> None:
    """Move Silver rows to the partition of their actual crawl date, keeping the old directories."""
    lake = Lake(spark, options.lake)
    with exclusive_run(lake):
        relabel.migrate_silver(lake)


def _run_raw_load(spark: SparkSession, options: Options) -> None:
    """Overwrite the raw listings table with all Silver data."""
    load_raw_listings(Lake(spark, options.lake))


def _run_snapshot(spark: SparkSession, options: Options) -> None:
    """Update the product history from the raw listings."""
    lake = Lake(spark, options.lake)
    spec = _build_snapshot_spec(options)
    if options.catch_up:
        warehouse_steps.catch_up_products(lake, spec)
    else:
        warehouse_steps.snapshot_products(lake, options.at, spec)


def _run_models(spark: SparkSession, options: Options) -> None:
    """Rebuild the dimension and fact tables."""
    warehouse_steps.build_models(Lake(spark, options.lake))


def _run_data_tests(spark: SparkSession, options: Options) -> None:
    """Run the warehouse's data tests."""
    _require_tests_passed(
        failed_tests(warehouse_steps.check_models(Lake(spark, options.lake)))
    )


def _check_grain(spark: SparkSession, options: Options) -> None:
    """Fail if a fact table contains duplicate readings, and store the duplicate keys."""
    results = grain.check_stored_grain(Lake(spark, options.lake))
    results.show()
    _require_tests_passed(
        [row.check_name for row in results.filter("NOT passed").collect()]
    )


def _publish(spark: SparkSession, options: Options) -> None:
    """Publish the current dimensions, facts and staging views to the catalog."""
    publish_catalog(Lake(spark, options.lake), options.gold, options.staging)


def _list_unused_folders(spark: SparkSession, options: Options) -> None:
    """List directories not referenced by any current table version, for retention cleanup."""
    lake = Lake(spark, options.lake)
    for table_name in files.list_names(spark, lake.warehouse):
        for folder in lake.table(table_name).unused_folders():
            print(folder)


def _check_listings(spark: SparkSession, options: Options) -> None:
    """Run listing checks on one day of Silver and store failures. Warnings do not fail the job."""
    lake = Lake(spark, options.lake)
    listings = layers.read_silver(spark, lake.silver, str(options.day))
    _report_check_results(
        checks.evaluate_checks(listings, listing_checks.SEVERITY_CHECKS, lake)
    )


def _check_freshness(spark: SparkSession, options: Options) -> None:
    """Check a table's freshness from its latest load time. Warnings do not fail the job."""
    df = Lake(spark, options.lake).table(options.table).read()
    thresholds = (timedelta(days=options.warn_days), timedelta(days=options.error_days))
    source = freshness.FreshnessSource(
        options.table, df, options.column, options.where, *thresholds
    )
    _report_check_results(freshness.evaluate_freshness([source], options.at))


def _run_sql(spark: SparkSession, options: Options) -> None:
    """Run a SQL statement against the lake's tables and staging views."""
    warehouse_steps.publish_lake(Lake(spark, options.lake))
    _write_or_show(spark.sql(options.statement), options.output)


def _run_daily(spark: SparkSession, options: Options) -> None:
    """Run the daily pipeline: Bronze quality gate, Silver, star schema and data tests."""
    lake = Lake(spark, options.lake)
    categories = _read_categories(spark, options)
    run_args = (
        options.day,
        options.hour,
        categories,
        options.at,
        _build_gate_thresholds(options),
    )
    status = runs.run_day(
        lake,
        *run_args,
        incremental=options.incremental,
        settings=_build_lake_settings(options),
    )
    _require_tests_passed(status.failed_tests)


def _run_refresh(spark: SparkSession, options: Options) -> None:
    """Load Silver, rebuild all models, then take the product snapshot."""
    settings = runs.LakeSettings(
        snapshot=_build_snapshot_spec(options), publish=options.publish
    )
    runs.refresh_warehouse(Lake(spark, options.lake), options.at, settings=settings)


def _run_rebuild(spark: SparkSession, options: Options) -> None:
    """Rebuild Silver, the product history and the star schema from Bronze alone."""
    _require_tests_passed(
        runs.rebuild_lake(
            Lake(spark, options.lake), _build_lake_settings(options)
        ).failed_tests
    )


def _run_seed(spark: SparkSession, options: Options) -> None:
    """Load seed CSV files into a typed table."""
    lake = Lake(spark, options.lake)
    type_overrides = dict(options.type)
    seeds.load_csv_files(
        lake, options.table, options.csv, type_overrides, options.full_refresh
    )


def _run_incremental_load(spark: SparkSession, options: Options) -> None:
    """Load a Parquet batch into a table using an incremental strategy."""
    table = Lake(spark, options.lake).table(options.table, options.partition_by)
    spec = incremental.LoadSpec(
        strategy=options.strategy,
        key=options.key,
        condition=options.condition,
        update_columns=options.update,
        exclude_columns=options.exclude,
        on_schema_change=options.on_schema_change,
    )
    batch = spark.read.parquet(options.delivery)
    if options.days:
        incremental.backfill_days(
            table, batch, spec, options.days, load_id=options.load_id
        )
    else:
        incremental.load(table, batch, spec, options.load_id)


def _stream_silver(spark: SparkSession, options: Options) -> None:
    """Stream incoming Bronze files into Silver."""
    lake = Lake(spark, options.lake)
    start_silver_stream(
        lake, every=options.every, shop_url=options.shop_url
    ).awaitTermination()


def _stream_feed(spark: SparkSession, options: Options) -> None:
    """Update a table by streaming the price feed's Parquet files."""
    lake = Lake(spark, options.lake)
    updates = batches.read_feed(spark, options.feed)
    batch_handler = FEED_STREAMS[options.keep]
    feed.start_feed_stream(
        lake, options.keep, updates, batch_handler, options.every
    ).awaitTermination()


def _run_report(spark: SparkSession, options: Options) -> None:
    """Run one of the library's queries over exported tables."""
    _write_or_show(all_queries()[options.query](spark, options.tables), options.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _report_check_results(results: DataFrame) -> None:
    results.show(truncate=False)
    if checks.has_errors(results):
        raise JobError("a check ended in an error")


def _read_categories(spark: SparkSession, options: Options) -> DataFrame:
    return spark.read.schema(schemas.CRAWL_CATEGORIES).parquet(options.categories)


def _build_gate_thresholds(options: Options) -> gate.QualityGateThresholds:
    return gate.QualityGateThresholds(options.min_rows, options.max_empty_categories)


def _build_snapshot_spec(options: Options) -> SnapshotSpec:
    return replace(
        PRODUCT_SNAPSHOT,
        check_columns=(
            "all" if "all" in options.check_columns else options.check_columns
        ),
        hard_deletes=options.hard_deletes,
    )


def _build_lake_settings(options: Options) -> runs.LakeSettings:
    return runs.LakeSettings(
        options.shop_url, _build_snapshot_spec(options), options.publish
    )


def _require_tests_passed(failures: list[str]) -> None:
    if failures:
        raise JobError("data tests failed: " + "; ".join(failures))


def _parse_utc_time(text: str) -> datetime:
    now = datetime.now(UTC).replace(microsecond=0)
    timestamp = now if text == "now" else datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _parse_month(text: str) -> str:
    return f"{date.fromisoformat(f'{text}-01'):%Y-%m}"


_DAY_ARGS = {
    "day": {"type": date.fromisoformat, "help": "local day of the crawl, YYYY-MM-DD"}
}
_CATEGORIES_ARGS = {
    "--categories": {"required": True, "help": "Parquet table of expected categories"}
}
_GATE_ARGS = {
    **_DAY_ARGS,
    "hour": {"help": "hour label of the run, 00 to 23"},
    **_CATEGORIES_ARGS,
    "--min-rows": {"type": int, "default": gate.QualityGateThresholds.min_rows},
    "--max-empty-categories": {
        "type": int,
        "default": gate.QualityGateThresholds.max_empty_categories,
    },
}
_SNAPSHOT_TIME_ARGS = {
    "--at": {
        "type": _parse_utc_time,
        "default": "now",
        "help": "snapshot time in UTC; give the same one again to finish a stopped run",
    }
}
_SHOP_ARGS = {
    "--shop-url": {
        "default": silver.SHOP_URL,
        "help": "what every product's URL starts with",
    }
}
_HISTORY_ARGS = {
    "--check-columns": {
        "nargs": "+",
        "choices": ("all", *ATTRIBUTES),
        "default": CHECK_COLUMNS,
        "metavar": "COLUMN",
        "help": "the attributes whose change opens a version, or 'all'",
    },
    "--hard-deletes": {
        "choices": HARD_DELETE_MODES,
        "default": PRODUCT_SNAPSHOT.hard_deletes,
        "help": "what becomes of a product that the newest crawl day lacks",
    },
}
_PUBLISH_ARGS = {
    "--publish": {"action": "store_true", "help": "end by updating the catalog's names"}
}
_SETTINGS_ARGS = {**_SHOP_ARGS, **_HISTORY_ARGS, **_PUBLISH_ARGS}
_OUTPUT_ARGS = {
    "--output": {
        "help": "new folder for the result; without it the first rows are shown"
    }
}
_TRIGGER_ARGS = {
    "--every": {"help": "run on at this interval, such as '1 minute', once caught up"}
}
_FEED_ARGS = {
    "feed": {"help": "folder in which the feed's files arrive"},
    **_TRIGGER_ARGS,
}

# Maps each lake subcommand to its job and the arguments that follow the lake path.
_LAKE_JOBS: dict[str, tuple[Job, dict[str, dict]]] = {
    "land": (
        _run_landing,
        {
            "pages": {"help": "Parquet table of the listing service's responses"},
            **_CATEGORIES_ARGS,
            "--only": {
                "help": "aliases or ids, separated by commas, or 'all' for every alias"
            },
            "--hour": {"help": "hour label to use instead of the crawl's own"},
        },
    ),
    "gate": (_run_quality_gate, _GATE_ARGS),
    "silver": (_run_silver, {**_DAY_ARGS, **_SHOP_ARGS}),
    "compact": (
        _run_compaction,
        {
            "month": {"type": _parse_month, "help": "YYYY-MM"},
            "--dry-run": {"action": "store_true"},
        },
    ),
    "relabel": (_run_relabel, {}),
    "load": (_run_raw_load, {}),
    "snapshot": (
        _run_snapshot,
        {
            **_SNAPSHOT_TIME_ARGS,
            **_HISTORY_ARGS,
            "--catch-up": {
                "action": "store_true",
                "help": "one snapshot per missed crawl day",
            },
        },
    ),
    "models": (_run_models, {}),
    "test": (_run_data_tests, {}),
    "check-grain": (_check_grain, {}),
    "publish": (
        _publish,
        {"--gold": {"default": "gold"}, "--staging": {"default": "staging"}},
    ),
    "unused": (_list_unused_folders, {}),
    "check-listings": (_check_listings, _DAY_ARGS),
    "freshness": (
        _check_freshness,
        {
            "table": {},
            "column": {"help": "the load time, in UTC"},
            "--where": {"help": "SQL that limits the rows which count"},
            "--warn-days": {
                "type": float,
                "default": freshness.FreshnessSource.warn_after.days,
            },
            "--error-days": {
                "type": float,
                "default": freshness.FreshnessSource.error_after.days,
            },
            "--at": {
                "type": _parse_utc_time,
                "default": "now",
                "help": "check time in UTC",
            },
        },
    ),
    "sql": (_run_sql, {"statement": {}, **_OUTPUT_ARGS}),
    "daily": (
        _run_daily,
        {
            **_GATE_ARGS,
            **_SNAPSHOT_TIME_ARGS,
            **_SETTINGS_ARGS,
            "--incremental": {
                "action": "store_true",
                "help": "read new and changed days only",
            },
        },
    ),
    "refresh": (
        _run_refresh,
        {**_SNAPSHOT_TIME_ARGS, **_HISTORY_ARGS, **_PUBLISH_ARGS},
    ),
    "rebuild": (_run_rebuild, _SETTINGS_ARGS),
    "seed": (
        _run_seed,
        {
            "table": {},
            "csv": {"help": "a file, a folder or a glob"},
            "--type": {
                "nargs": 2,
                "action": "append",
                "default": [],
                "help": "column and type",
            },
            "--full-refresh": {"action": "store_true"},
        },
    ),
    "deliver": (
        _run_incremental_load,
        {
            "table": {},
            "delivery": {"help": "Parquet files to load"},
            "--strategy": {"choices": incremental.STRATEGIES},
            "--key": {"nargs": "+", "default": ()},
            "--condition": {
                "help": "SQL that limits the stored rows which may be touched"
            },
            "--update": {
                "nargs": "+",
                "default": (),
                "help": "the only columns a merge updates",
            },
            "--exclude": {
                "nargs": "+",
                "default": (),
                "help": "columns a merge leaves alone",
            },
            "--on-schema-change": {"default": "ignore"},
            "--partition-by": {"help": "partition column, if the table is new"},
            "--days": {"help": "merge day by day over 'start' or 'start,end'"},
            "--load-id": {
                "help": "names the delivery, so that a retry does not load it twice"
            },
        },
    ),
    "stream-silver": (_stream_silver, {**_TRIGGER_ARGS, **_SHOP_ARGS}),
    "stream-feed": (_stream_feed, {**_FEED_ARGS, "keep": {"choices": FEED_STREAMS}}),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("pricetrail", description=__doc__)
    parser.add_argument("--master", help="where to run, unless spark-submit decides")
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, job: Job, arguments: dict[str, dict], epilog: str = ""
    ) -> None:
        summary = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, epilog=epilog
        )
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        subparser.set_defaults(job=job)
        for argument, kwargs in arguments.items():
            subparser.add_argument(argument, **kwargs)

    for name, (job, arguments) in _LAKE_JOBS.items():
        add_job(name, job, {"lake": {"help": "the data folder"}, **arguments})
    descriptions = {
        name: query.__doc__.splitlines()[0] for name, query in all_queries().items()
    }
    report_arguments = {
        "query": {
            "choices": descriptions,
            "metavar": "query",
            "help": "one of those listed below",
        },
        "tables": {"help": "folder of the exported tables"},
        **_OUTPUT_ARGS,
    }
    report_epilog = "\n".join(
        f"{name}\n    {description}" for name, description in descriptions.items()
    )
    add_job("report", _run_report, report_arguments, report_epilog)
    return parser
