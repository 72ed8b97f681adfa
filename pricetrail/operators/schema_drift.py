"""Detect and handle schema drift between a batch and its target table. No rows are read."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType, StructType, TimestampNTZType

from pricetrail.errors import SchemaError
from pricetrail.functions.casts import strict_cast


@dataclass(frozen=True)
class ColumnTypePair:
    """A column's source and target types, with `None` on the side where it is missing."""

    name: str
    source_type: str | None
    target_type: str | None

    @property
    def status(self) -> str:
        """The change relative to the target: 'added', 'removed', 'retyped' or 'same'."""
        if self.target_type is None:
            return "added"
        if self.source_type is None:
            return "removed"
        return "same" if self.source_type == self.target_type else "retyped"


@dataclass(frozen=True)
class SchemaDrift:
    """A comparison of all columns in two schemas, ignoring column order and nullability."""

    columns: tuple[ColumnTypePair, ...] = ()

    @classmethod
    def between(cls, source: StructType, target: StructType) -> "SchemaDrift":
        """Compare two schemas, matching columns by name."""
        source_types = _type_names(source)
        target_types = _type_names(target)
        return cls(
            tuple(
                ColumnTypePair(name, source_types.get(name), target_types.get(name))
                for name in {**target_types, **source_types}
            )
        )

    @property
    def changed(self) -> bool:
        """Whether the two schemas differ."""
        return any(column.status != "same" for column in self.columns)

    def names(self, status: str) -> list[str]:
        """Return the names of the columns with the given status."""
        return [column.name for column in self.columns if column.status == status]

    def __str__(self) -> str:
        differences = [
            f"{column.name} {column.status} ({column.target_type} -> {column.source_type})"
            for column in self.columns
            if column.status != "same"
        ]
        return "; ".join(differences) or "no differences"


def _type_names(schema: StructType) -> Mapping[str, str]:
    def format_type(data_type: DataType) -> str:
        return (
            "timestamp"
            if isinstance(data_type, TimestampNTZType)
            else data_type.simpleString()
        )

    return {field.name: format_type(field.dataType) for field in schema}


def evolve_schema(source: StructType, target: StructType, policy: str) -> StructType:
    """Return the target's schema after loading the source under the given policy.

    - 'fail' raises `SchemaError` on any difference.
    - 'append_new_columns' adds new source columns and keeps all existing columns and their types.
    - 'sync_all_columns' adds, drops and retypes columns to match the source.
    - 'ignore', and any unknown policy, keeps the target's schema.
    """
    drift = SchemaDrift.between(source, target)
    added = [source[name] for name in drift.names("added")]
    if policy == "fail" and drift.changed:
        raise SchemaError(f"the delivery's schema has drifted: {drift}")
    if policy == "append_new_columns":
        return StructType([*target, *added])
    if policy == "sync_all_columns":
        retyped = drift.names("retyped")
        shared = [name for name in target.names if name in source.names]
        return StructType(
            [*((source if n in retyped else target)[n] for n in shared), *added]
        )
    return target


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema`. Missing columns are null; invalid casts fail."""
    source_types = dict(df.dtypes)

    def conform_column(name: str, data_type: DataType) -> Column | str:
        if name not in source_types:
            return lit(None).cast(data_type).alias(name)
        if source_types[name] == data_type.simpleString():
            return name
        return strict_cast(name, data_type).alias(name)

    return df.select(*(conform_column(field.name, field.dataType) for field in schema))
