"""Content-addressed WARC archive that deduplicates payloads and preserves headers verbatim.

    <archive>/payloads      `address` (SHA-256) and `payload`, bucketed by address
    <archive>/heads         raw `head` bytes and payload address for each record
    <archive>/layout.json   bucket count; written last, so it also serves as the commit marker

Integrity is checked on both write and read: payloads with the same address are compared byte by
byte on write and rehashed on read. Records are rebuilt with a join that shuffles only the headers.

Edge cases: null HTML is stored as an empty payload, and a null or empty URL as `about:blank`. A
null page id is omitted from the header and sorts last. Duplicate rows become separate records, one
of which is the response. Empty input produces an empty archive. Extra columns are ignored
regardless of their names.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    sha2,
    struct,
    substr,
    unhex,
    when,
)

from pricetrail.errors import NoDataError
from pricetrail.llm import warc_records as warc
from pricetrail.llm.text import null_to_empty
from pricetrail.operators.joins import join_lookup
from pricetrail.operators.partitioning import crowded_keys
from pricetrail.sources import files
from pricetrail.sources.scratch import briefly_materialized


@dataclass(frozen=True)
class Archive:
    """A write-once archive on shared storage, populated by `store_records` or `store_pages`."""

    spark: SparkSession
    folder: str

    def store_records(self, records: DataFrame) -> "Archive":
        """Store records from `read_warc_files` without modifying them."""
        hashed_df = records.withColumn("address", _address(col("payload")))
        headers = hashed_df.select("origin", "position", "head", "address")
        return self._store(headers.withColumn("has_payload", lit(True)), hashed_df)

    def store_pages(
        self, pages: DataFrame, fetched_at: datetime, least_revisit_bytes: int = 0
    ) -> "Archive":
        """Write a record for each row of `page_id`, `url` and `html`.

        When pages share a payload of at least `least_revisit_bytes`, the lowest id becomes the
        response record and the rest become revisit records. A naive `fetched_at` is treated as UTC.
        """
        payload = null_to_empty("html").cast("binary")
        hashed_df = pages.select(
            "page_id",
            warc.target_uri(col("url")).alias("uri"),
            payload.alias("payload"),
            _address(payload).alias("address"),
        )
        metadata_cols = {
            "position": monotonically_increasing_id(),
            "bytes": octet_length("payload"),
            "sha1": warc.sha1_base32(col("payload")),
        }
        with briefly_materialized(
            hashed_df.withColumns(metadata_cols).drop("payload")
        ) as captures:
            return self._store(
                _build_page_headers(captures, fetched_at, least_revisit_bytes),
                hashed_df,
            )

    def records(self) -> DataFrame:
        """Return each record's `origin`, `position`, raw bytes (`record`) and `payload`.

        Revisit records written by `store_pages` return the payload they reference. Reading a
        missing or corrupt payload fails the job.
        """
        payloads = self._payloads()
        headers = self.spark.read.parquet(f"{self.folder}/heads")
        if (is_hot_key := crowded_keys(headers, "address")) is None:
            joined = headers.join(payloads, "address", "left")
        else:
            # Handle skew by redistributing only hot-key payloads; the rest stay bucketed.
            hot_joined = join_lookup(
                headers.filter(is_hot_key),
                payloads.filter(is_hot_key),
                "address",
                is_hot_key,
                "left",
            )
            joined = (
                headers.filter(~is_hot_key)
                .join(payloads, "address", "left")
                .unionByName(hot_joined)
            )

        error_message = concat(lit("missing or damaged payload "), F.hex("address"))
        is_intact = _address(col("payload")) == col("address")
        verified = joined.withColumn(
            "payload",
            when(is_intact, col("payload")).otherwise(raise_error(error_message)),
        )
        body = when(col("has_payload"), col("payload")).otherwise(lit(b""))
        record = concat("head", body, lit(warc.BLANK_LINE.encode()))
        return verified.select("origin", "position", record.alias("record"), "payload")

    def export(self, folder: str, compression: str = "gzip") -> None:
        """Write the records as WARC files, one per task, for other tools to read."""
        unterminated = substr(
            "record", lit(1), octet_length("record") - len(warc.BLANK_LINE)
        )
        self.records().select(unterminated.cast("string")).write.text(
            folder, compression, lineSep=warc.BLANK_LINE
        )

    def _store(self, headers: DataFrame, hashed_df: DataFrame) -> "Archive":
        headers.write.parquet(f"{self.folder}/heads", compression="zstd")
        # Use one bucket per shuffle partition so a single shuffle both deduplicates and buckets.
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        deduplicated = hashed_df.groupBy("address").agg(
            F.min("payload").alias("lowest"), F.max("payload").alias("highest")
        )
        collision = raise_error(concat(lit("payloads differ at "), F.hex("address")))
        payload = when(col("lowest") == col("highest"), col("lowest")).otherwise(
            collision
        )
        with self._table_name() as name:
            writer = deduplicated.select("address", payload.alias("payload")).write
            writer.bucketBy(num_buckets, "address").saveAsTable(
                name, "parquet", path=self._payload_folder(), compression="zstd"
            )
        files.create_text(
            self.spark, self._layout_file(), json.dumps({"buckets": num_buckets})
        )
        return self

    def _payloads(self) -> DataFrame:
        if not files.exists(self.spark, self._layout_file()):
            raise NoDataError(f"there is no whole archive at {self.folder}")
        num_buckets = json.loads(files.read_text(self.spark, self._layout_file()))[
            "buckets"
        ]
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} (address binary, payload binary) USING parquet"
                f" CLUSTERED BY (address) INTO {num_buckets:d} BUCKETS LOCATION {{folder}}",
                folder=self._payload_folder(),
            )
            return self.spark.table(name)

    def _layout_file(self) -> str:
        return f"{self.folder}/layout.json"

    def _payload_folder(self) -> str:
        return files.qualify_path(self.spark, f"{self.folder}/payloads")

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark bucketing requires a catalog table. It is external, so dropping it keeps the files.
        """
        name = f"warc_payloads_{uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def parse_page_records(records: DataFrame) -> DataFrame:
    """Parse page metadata from the raw records written by `store_pages`.

    Columns: `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to`, `url`, and
    `digest_matches` (whether the digest in the header equals the recomputed payload digest).
    """
    header = col("head")
    parsed = records.select(
        warc.extract_warc_header(col("record")).alias("head"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        warc.sha1_base32(col("payload")).alias("payload_digest"),
    )
    header_digest = warc.get_header_field(header, "WARC-Payload-Digest")
    return parsed.select(
        warc.get_header_field(header, "Page-ID").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        warc.get_header_field(header, "WARC-Type").alias("record_type"),
        warc.get_header_field(header, "Refers-To-Page-ID")
        .cast("long")
        .alias("refers_to"),
        warc.get_header_field(header, "WARC-Target-URI").alias("url"),
        (header_digest == concat(lit("sha1:"), "payload_digest")).alias(
            "digest_matches"
        ),
    )


def _address(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


def _build_page_headers(
    captures: DataFrame, fetched_at: datetime, least_revisit_bytes: int
) -> DataFrame:
    fetched_at_utc = fetched_at.astimezone(UTC) if fetched_at.tzinfo else fetched_at
    date = lit(fetched_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ"))
    record_id = warc.record_id(struct("page_id", "uri", "address", "position", date))
    with_ids = captures.withColumn("record_id", record_id)
    sort_key = struct(isnull("page_id"), "page_id", "uri", "record_id")
    duplicates = (
        with_ids.filter(col("bytes") >= least_revisit_bytes)
        .groupBy("address")
        .agg(F.min(sort_key).alias("first"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = join_lookup(
        with_ids, duplicates, "address", crowded_keys(captures, "address"), "left"
    )

    original = when(col("first.record_id") != col("record_id"), col("first"))
    is_response = original.isNull()
    http_header = warc.header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": col("bytes")},
    )
    fields = {
        "WARC-Type": when(is_response, "response").otherwise("revisit"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "WARC-Profile": when(~is_response, warc.REVISIT_PROFILE),
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["uri"],
        "WARC-Refers-To-Date": when(~is_response, date),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": original["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http_header)
        + when(is_response, col("bytes")).otherwise(0),
    }
    return joined.select(
        lit(None).cast("string").alias("origin"),
        "position",
        concat(warc.header("WARC/1.1", fields), http_header)
        .cast("binary")
        .alias("head"),
        "address",
        is_response.alias("has_payload"),
    )
