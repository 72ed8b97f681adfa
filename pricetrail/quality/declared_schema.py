"""Validate a table's columns and types against its schema contract, without reading any rows."""

import re
import warnings
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from pricetrail.errors import SchemaError
from pricetrail.operators.schema_drift import SchemaDrift
from pricetrail.sources.literals import create_literal_df
from pricetrail.sources.table import Table

SchemaContract = Mapping[str, str]

_STATUS_BY_CHANGE = {
    "same": "ok",
    "added": "undeclared",
    "removed": "missing",
    "retyped": "wrong_type",
}


def compare_with_contract(df: DataFrame, contract: SchemaContract) -> SchemaDrift:
    """Return the schema drift between the DataFrame (source) and the contract (target)."""
    if not contract:
        raise ValueError("a schema contract must declare at least one column")
    for name, dtype in contract.items():
        if re.search(r"\b(decimal|dec|numeric)\b(?!\s*[(:])", dtype, re.IGNORECASE):
            warnings.warn(
                f"{name} is declared without precision and holds no cents", stacklevel=2
            )
    declared_schema = StructType.fromDDL(
        ", ".join(f"`{n}` {dtype}" for n, dtype in contract.items())
    )
    return SchemaDrift.between(df.schema, declared_schema)


def build_contract_report(df: DataFrame, contract: SchemaContract) -> DataFrame:
    """Report each declared or actual column as 'ok', 'missing', 'undeclared' or 'wrong_type'."""
    drift = compare_with_contract(df, contract)
    is_valid = not drift.changed
    return create_literal_df(
        df.sparkSession,
        [
            (
                c.name,
                c.target_type,
                c.source_type,
                _STATUS_BY_CHANGE[c.status],
                is_valid,
            )
            for c in drift.columns
        ],
        "column_name string, declared_type string, actual_type string, verdict string, "
        "contract_holds boolean",
    )


def enforce_contract(name: str, df: DataFrame, contract: SchemaContract) -> DataFrame:
    """Select the columns in declared order, raising `SchemaError` if the contract is violated."""
    drift = compare_with_contract(df, contract)
    if drift.changed:
        raise SchemaError(f"{name} would break its contract: {drift}")
    return df.select(*contract)


def publish(table: Table, df: DataFrame, contract: SchemaContract) -> Table:
    """Validate `df` against the contract, then overwrite the table with it."""
    return table.overwrite(enforce_contract(table.name, df, contract))
