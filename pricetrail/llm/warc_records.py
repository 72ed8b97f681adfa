"""WARC 1.1 (ISO 28500) helpers to build headers, split files into records and parse fields.

A record consists of a `head`, a `payload` and two trailing CRLFs. The head contains the WARC
header, plus the HTTP header if the content block is an HTTP message.
"""

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    sha2,
    substring,
    substring_index,
    to_json,
    translate,
    when,
)

from pricetrail.llm.workers import Batches, map_batches

CRLF = "\r\n"
BLANK_LINE = CRLF * 2

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps the digits produced by `conv` to the RFC 4648 base32 alphabet.
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_GZIP_MAGIC = b"\x1f\x8b"
_BLOCK_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_BLOCK = re.compile(rb"\r\nContent-Type:[ \t]*application/http", re.IGNORECASE)
_RECORDS_PER_BATCH = 64


def sha1_base32(content: Column) -> Column:
    """Return the base32 SHA-1 digest used in WARC headers.

    Encodes in 40-bit chunks, each converting 10 hex digits to 8 base32 digits.
    """
    hex_digest = sha1(content)
    chunks = (
        conv(substring(hex_digest, start, 10), 16, 32) for start in (1, 11, 21, 31)
    )
    return translate(
        concat(*(lpad(chunk, 8, "0") for chunk in chunks)), *_BASE32_DIGITS
    )


def record_id(unique_key: Column) -> Column:
    """Return a name-based UUID (version 8) from a struct that uniquely identifies a record."""
    pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(
        sha2(to_json(unique_key), 256), pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def target_uri(url: Column) -> Column:
    """Percent-encode a URL's whitespace for a header; null or empty becomes `about:blank`."""
    for char in " \t\r\n":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    return when(url != "", url).otherwise("about:blank")


def header(first_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Build a WARC or HTTP header terminated by a blank line, omitting null fields."""
    lines = (concat(lit(f"{name}: "), lit(value)) for name, value in fields.items())
    return concat(concat_ws(CRLF, lit(first_line), *lines), lit(BLANK_LINE))


def extract_warc_header(record: Column) -> Column:
    """Return a record's WARC header as a string."""
    return substring_index(record.cast("string"), BLANK_LINE, 1)


def get_header_field(header_text: Column, name: str) -> Column:
    """Return the first value of header field `name`, or null if it is missing or empty."""
    value = regexp_extract(
        header_text, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1
    )
    return nullif(value, lit(""))


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files as `origin`, `position` in the file, `head` and `payload`.

    Spark loads each file into a single task, so it must fit in memory; decompression is streamed
    record by record. A malformed or truncated file fails the job with its path in the error.
    """
    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    schema = "origin string, position long, head binary, payload binary"
    return map_batches(files_df, _split_files, schema)


def split_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield `(head, payload)` per record, reading blocks by Content-Length, not by delimiter."""
    blank_line = BLANK_LINE.encode()
    while head := stream.readline():
        if not head.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {head[:40]!r}")
        while not head.endswith(blank_line) and (line := stream.readline()):
            head += line
        if not (length_match := _BLOCK_LENGTH.search(head)):
            raise ValueError("a record has no Content-Length")
        block = stream.read(int(length_match[1]))
        if stream.read(len(blank_line)) != blank_line:
            raise ValueError("a record does not end where its Content-Length says")
        if _HTTP_BLOCK.search(head):
            http_header, separator, block = block.partition(blank_line)
            head += http_header + separator
        yield head, block


def _split_files(batches: Batches) -> Batches:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            is_gzipped = stream.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC)
            records = enumerate(
                split_records(gzip.open(stream) if is_gzipped else stream)
            )
            try:
                while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(
                        [
                            {
                                "origin": path,
                                "position": position,
                                "head": head,
                                "payload": payload,
                            }
                            for position, (head, payload) in chunk
                        ]
                    )
            except (ValueError, EOFError, gzip.BadGzipFile) as exc:
                raise ValueError(f"{path} is not a whole WARC file: {exc}") from exc
