"""Deterministic hash keys: the same input produces the same key across tasks and runs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    conv,
    count,
    lit,
    md5,
    struct,
    substring,
    to_json,
    xxhash64,
)

from pricetrail.functions.columns import ColumnOrName, as_column


def hash_text(value: ColumnOrName) -> Column:
    """Return the lowercase hex MD5 of the value cast to a string, or null for null input."""
    return md5(as_column(value).cast("string"))


def surrogate_key(value: ColumnOrName) -> Column:
    """Build a non-negative key: the absolute value of the first 64 hash bits as a signed bigint."""
    signed_decimal = conv(substring(hash_text(value), 1, 16), 16, -10)
    return F.abs(signed_decimal.cast("bigint"))


def build_version_id(*parts: ColumnOrName) -> Column:
    """Hash the parts joined by '|', treating nulls as empty strings."""
    strings = [coalesce(as_column(part).cast("string"), lit("")) for part in parts]
    return md5(concat_ws("|", *strings))


def content_checksum(*columns: ColumnOrName) -> Column:
    """Aggregate a group's rows into an order-independent checksum string."""
    # JSON distinguishes nulls in different columns and supports types that cannot be hashed.
    microsecond_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    json_options = dict.fromkeys(
        ["timestampFormat", "timestampNTZFormat"], microsecond_format
    )
    row_hash = xxhash64(to_json(struct(*columns), json_options))
    return concat_ws(":", count("*"), F.sum(row_hash.cast("decimal(28, 0)")))
