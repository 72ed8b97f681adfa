"""Pipeline entry points: the scheduled daily run, the manual refresh, and the rebuild from Bronze.

Daily and refresh run IDs are derived from their arguments, including the snapshot time. Rerunning
with the same arguments resumes the remaining steps. To reprocess a day, use a new snapshot time.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame

from pricetrail.concurrency import run_together
from pricetrail.errors import NoDataError
from pricetrail.history.products import PRODUCT_SNAPSHOT
from pricetrail.ingest.compaction import compact_month
from pricetrail.ingest.gate import QualityGateThresholds, require_complete_run
from pricetrail.ingest.silver import SHOP_URL, build_silver
from pricetrail.operators.snapshots import SnapshotSpec
from pricetrail.plans import warehouse_steps
from pricetrail.plans.extension import extend_warehouse
from pricetrail.plans.steps import RetryPolicy, Step, run_steps
from pricetrail.quality.suite import failed_tests
from pricetrail.sources.lake import Lake
from pricetrail.warehouse.publication import publish_catalog
from pricetrail.warehouse.raw import load_raw_listings


@dataclass(frozen=True)
class LakeSettings:
    """Settings that should match across all runs on a lake to avoid spurious product versions.

    With `publish`, a run ends by registering its tables in the catalog under `gold` and `staging`.
    """

    shop_url: str = SHOP_URL
    snapshot: SnapshotSpec = PRODUCT_SNAPSHOT
    publish: bool = False


@dataclass(frozen=True)
class RunStatus:
    """The outcome of a run. Failed data tests are reported here but do not trigger a rollback."""

    failed_tests: list[str]

    @property
    def passed(self) -> bool:
        """Whether every data test passed."""
        return not self.failed_tests


def run_day(
    lake: Lake,
    day: date,
    hour: str,
    categories: DataFrame,
    snapshot_time: datetime,
    thresholds: QualityGateThresholds = QualityGateThresholds(),
    retry: RetryPolicy = RetryPolicy(),
    incremental: bool = False,
    settings: LakeSettings = LakeSettings(),
) -> RunStatus:
    """Load one day of Bronze data into Silver, then build and test the star schema.

    The crawl for `hour` must pass the quality gate first; otherwise `QualityGateError` is raised
    and nothing is written. By default the warehouse is rebuilt from all of Silver. An `incremental`
    run produces the same tables and test results, but its cost scales with the new and changed
    days; see `extend_warehouse`.
    """
    retry.run(
        "gate",
        partial(require_complete_run, lake, str(day), hour, categories, thresholds),
    )
    load = partial(load_raw_listings, lake)
    compact = partial(compact_month, lake, f"{day:%Y-%m}")
    spec = settings.snapshot
    steps = {"silver": partial(build_silver, lake, str(day), settings.shop_url)}
    if incremental:
        steps["extend"] = partial(extend_warehouse, lake, day, snapshot_time, spec=spec)
        steps["compact"] = compact
    else:
        steps["load_and_compact"] = partial(run_together, lake.spark, [load, compact])
        steps["snapshot"] = partial(
            warehouse_steps.snapshot_products, lake, snapshot_time, spec
        )
        steps["models"] = partial(warehouse_steps.build_models, lake)
        steps["tests"] = partial(warehouse_steps.check_models, lake)
    _run_pipeline(
        lake,
        f"daily-{day}-{hour}-{snapshot_time:%Y%m%dT%H%M%S}",
        steps,
        retry,
        settings,
    )
    return _read_run_status(lake)


def refresh_warehouse(
    lake: Lake,
    snapshot_time: datetime,
    retry: RetryPolicy = RetryPolicy(),
    listings: DataFrame | None = None,
    settings: LakeSettings = LakeSettings(),
) -> None:
    """Load Silver, or `listings` if given, build all models, then take the product snapshot.

    The snapshot runs last, so dimensions and facts reflect the history as it was before this run.
    """
    spec = settings.snapshot
    steps = {
        "load": partial(load_raw_listings, lake, listings),
        "models": partial(warehouse_steps.build_models, lake),
        "snapshot": partial(
            warehouse_steps.snapshot_products, lake, snapshot_time, spec
        ),
    }
    _run_pipeline(
        lake, f"refresh-{snapshot_time:%Y%m%dT%H%M%S}", steps, retry, settings
    )


def rebuild_lake(
    lake: Lake,
    settings: LakeSettings = LakeSettings(),
    retry: RetryPolicy = RetryPolicy(),
) -> RunStatus:
    """Rebuild Silver, the product history and the star schema from all of Bronze, then run tests.

    The quality gate is skipped. The history is replaced by a backfill with one snapshot per crawl
    day, which daily runs with the same settings can continue. Every step starts from scratch, so an
    interrupted rebuild can simply be rerun. Fails before modifying the warehouse if Bronze has no
    valid records.
    """

    def parse_bronze() -> None:
        report = build_silver(lake, shop_url=settings.shop_url)
        if not report.silver_rows:
            raise NoDataError(f"all {report.corrupt_rows} Bronze lines are corrupt")

    steps = {
        "silver": parse_bronze,
        "load": partial(load_raw_listings, lake),
        "history": partial(
            warehouse_steps.catch_up_products, lake, settings.snapshot, anew=True
        ),
        "models": partial(warehouse_steps.build_models, lake),
        "tests": partial(warehouse_steps.check_models, lake),
    }
    _run_pipeline(lake, f"rebuild-{uuid4().hex}", steps, retry, settings)
    return _read_run_status(lake)


def _run_pipeline(
    lake: Lake,
    run_id: str,
    steps: Mapping[str, Step],
    retry: RetryPolicy,
    settings: LakeSettings,
) -> None:
    publish_steps = (
        {"publish": partial(publish_catalog, lake)} if settings.publish else {}
    )
    run_steps(lake, run_id, {**steps, **publish_steps}, retry)


def _read_run_status(lake: Lake) -> RunStatus:
    return RunStatus(failed_tests(lake.table(warehouse_steps.TEST_RESULTS).read()))
