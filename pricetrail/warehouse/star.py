"""Define the star schema as lazy DataFrames and write it to lake tables."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricetrail.concurrency import run_together
from pricetrail.quality import declared_schema
from pricetrail.sources.lake import Lake
from pricetrail.sources.scratch import briefly_materialized
from pricetrail.warehouse import dimensions, facts, staging
from pricetrail.warehouse.declarations import DECLARED_SCHEMAS
from pricetrail.warehouse.dimensions import CALENDAR_START, LOOKUPS

Models = dict[str, DataFrame]

DIMENSIONS = ("dim_date", "dim_brand", "dim_seller", "dim_category", "dim_product")
FACTS = ("fact_price_daily", "fact_price_change")


def star_models(staged: DataFrame, history: DataFrame) -> Models:
    """Return the dimension and fact DataFrames by table name, without writing them."""
    keys = {entity: dimensions.lookup_keys(staged, entity) for entity in LOOKUPS}
    return {
        "dim_date": dimensions.date_dimension(staged.sparkSession),
        **{
            f"dim_{entity}": dimensions.lookup_dimension(staged, entity)
            for entity in LOOKUPS
        },
        "dim_product": dimensions.product_dimension(history, keys),
        **_fact_models(facts.fact_rows(staging.readings_by_product(staged), history)),
    }


def store_dimension(lake: Lake, name: str, model: DataFrame) -> DataFrame:
    """Validate `model` against its declared schema, overwrite the dimension and read it back."""
    return declared_schema.publish(
        lake.table(name), model, DECLARED_SCHEMAS[name]
    ).read()


def store_fact(
    lake: Lake, name: str, model: DataFrame, since: date = CALENDAR_START
) -> DataFrame:
    """Overwrite a fact table's partitions from `since` onward and read them back.

    `model` must match its declared schema. Facts are partitioned by day so that dashboard queries
    can use partition pruning.
    """
    validated = declared_schema.enforce_contract(name, model, DECLARED_SCHEMAS[name])
    start_key = int(f"{since:%Y%m%d}")
    table = lake.table(name, partition_by="date_key")

    def list_target_partitions() -> set[str]:
        return {date_key for date_key in table.partitions if int(date_key) >= start_key}

    # Rebalance to avoid one small file per task per date partition. It also splits skewed dates.
    rebalanced = validated.filter(col("date_key") >= start_key).hint(
        "rebalance", "date_key"
    )
    return table.replace(list_target_partitions(), rebalanced).read(
        list_target_partitions()
    )


def build_star(lake: Lake, staged: DataFrame, history: DataFrame) -> Models:
    """Overwrite all dimension and fact tables and read them back.

    Facts are written last so that readers never see a foreign key missing from its dimension.
    """
    stored = build_dimensions(
        lake, dimensions.extract_name_observations(staged), history
    )
    return stored | build_facts(lake, staged, history)


def build_dimensions(lake: Lake, observations: DataFrame, history: DataFrame) -> Models:
    """Overwrite all five dimensions. The three lookups share one aggregation of `observations`."""
    with briefly_materialized(dimensions.get_latest_names(observations)) as names:
        base_dims = {
            f"dim_{entity}": dimensions.as_lookup(names, entity) for entity in LOOKUPS
        }
        base_dims["dim_date"] = dimensions.date_dimension(lake.spark)
        stored = _store_all(lake, store_dimension, base_dims)
    products = dimensions.product_dimension(
        history, {n: stored[f"dim_{n}"] for n in LOOKUPS}
    )
    return stored | {"dim_product": store_dimension(lake, "dim_product", products)}


def build_facts(
    lake: Lake, staged: DataFrame, history: DataFrame, since: date = CALENDAR_START
) -> Models:
    """Overwrite both fact tables from `since` onward, shuffling listings by product only once."""
    fact_df = facts.fact_rows(staging.readings_by_product(staged), history)
    with briefly_materialized(
        fact_df.filter(col("dt") >= str(since)).drop("product_id")
    ) as df:
        return _store_all(lake, partial(store_fact, since=since), _fact_models(df))


def _store_all(
    lake: Lake, store_fn: Callable[..., DataFrame], models: Models
) -> Models:
    jobs = [partial(store_fn, lake, name, model) for name, model in models.items()]
    return dict(zip(models, run_together(lake.spark, jobs), strict=True))


def _fact_models(fact_df: DataFrame) -> Models:
    return dict(
        zip(FACTS, (facts.as_daily_fact(fact_df), facts.as_change_fact(fact_df)))
    )
