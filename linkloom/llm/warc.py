"""Read and write web archives (WARC, ISO 28500) as DataFrames of records."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Buffer, Iterable, Iterator
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    concat_ws,
    convert_timezone,
    get,
    instr,
    isnotnull,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    rtrim,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from linkloom.llm import arrays

STREAMED_SUFFIXES = (".gz", ".warc")
UNREADABLE = "unreadable"
RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, date timestamp, profile string, "
    "truncated boolean, status int, headers array<struct<name: string, value: string>>, "
    "payload binary"
)

_FRAME_SCHEMA = pa.schema(
    {
        "warc_head": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "cut": pa.bool_(),
    }
)
_CONTENT_LENGTH = re.compile(rb"^content-length:[ \t]*(\d{1,18})\s*$", re.I | re.M)
_HTTP_HEAD = re.compile(rb"(HTTP/\d.*?)(?:\r?\n\r?\n|\Z)", re.DOTALL)
_BATCH_BYTES = 4 * 1024**2
_PASSTHROUGH_CODEC = "org.apache.hadoop.io.compress.PassthroughCodec"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_STEP_BYTES = 16 * 1024

_Frame = tuple[str, str | None, bytes, bool]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into a DataFrame with ``RECORD_SCHEMA``.

    Files ending in one of ``STREAMED_SUFFIXES`` are streamed a few records at a time and have no
    size limit. Other files are loaded fully into memory and must be smaller than 2 GB.

    Records are framed by Content-Length, so payloads may contain arbitrary bytes. HTTP responses
    are split into ``status``, ``headers`` with lowercase names, and the raw ``payload``; any other
    block is returned entirely as payload. Missing or unparseable fields are null. Text between
    records is skipped, and incomplete records are marked ``truncated``.

    If decompression fails, reading resumes at the next valid gzip member. Each corrupt region
    produces a truncated row of type ``UNREADABLE``, whose id contains the ``xxhash64`` of the file
    path and the byte offset in that file.
    """
    frames = _read_raw_lines(spark, path).mapInArrow(
        _parse_batches, from_arrow_schema(_FRAME_SCHEMA)
    )

    def extract_field(name: str) -> Column:
        value = regexp_extract("warc_head", rf"(?i)\nWARC-{name}:[ \t]*([^\r\n]*)", 1)
        return nullif(rtrim(value), lit(""))

    return frames.select(
        extract_field("Record-ID").alias("record_id"),
        lower(extract_field("Type")).alias("record_type"),
        btrim(extract_field("Target-URI"), lit("<>")).alias("target_uri"),
        extract_field("Date").try_cast("timestamp").alias("date"),
        extract_field("Profile").alias("profile"),
        (col("cut") | extract_field("Truncated").isNotNull()).alias("truncated"),
        regexp_extract("http_head", r"^\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        _parse_headers(col("http_head")).alias("headers"),
        "payload",
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write ``RECORD_SCHEMA`` rows to a new directory, as one gzipped WARC file per partition.

    Null fields are omitted, null payloads are written as empty, and rows with a null status get no
    HTTP status line or headers.
    """

    def format_header(name: Column | str, value: Column) -> Column:
        text = concat(lit(name), lit(": "), value.cast("string"))
        return concat(regexp_replace(text, r"[\r\n]", " "), lit("\r\n"))

    headers = concat_ws(
        "", transform("headers", lambda h: format_header(h["name"], h["value"]))
    )
    http_head = concat(lit("HTTP/1.1 "), "status", lit(" \r\n"), headers, lit("\r\n"))
    date_utc = convert_timezone(None, lit("UTC"), col("date").cast("timestamp_ntz"))
    record = concat_ws(
        "",
        lit("WARC/1.1\r\n"),
        format_header("WARC-Record-ID", col("record_id")),
        format_header("WARC-Type", col("record_type")),
        format_header("WARC-Target-URI", col("target_uri")),
        format_header(
            "WARC-Date", regexp_replace(date_utc.cast("string"), "(.+) (.+)", "$1T$2Z")
        ),
        format_header("WARC-Profile", col("profile")),
        format_header("WARC-Truncated", when(col("truncated"), "unspecified")),
        format_header(
            "Content-Type",
            when(isnotnull("status"), "application/http; msgtype=response"),
        ),
        format_header("Content-Length", octet_length("block")),
        lit("\r\n"),
        "block",
    )
    block = concat_ws("", http_head, col("payload").cast("string"))
    lines = records.withColumn("block", block).select(record)
    writer = lines.write.option("zlib.compress.level", "BEST_SPEED")
    writer.text(path, compression="gzip", lineSep="\r\n\r\n")


def get_header(headers: Column, name: str) -> Column:
    """Return the first value of header ``name``, or null if absent. ``name`` must be lowercase."""
    return get(F.filter(headers, lambda header: lower(header["name"]) == name), 0)[
        "value"
    ]


def _parse_headers(http_head: Column) -> Column:
    def parse_line(line: Column) -> Column:
        name = lower(trim(substring_index(line, ":", 1)))
        value = btrim(substr(line, instr(line, ":") + 1), lit(" \t\r"))
        return struct(name.alias("name"), value.alias("value"))

    lines = split(regexp_replace(http_head, r"\r?\n[ \t]+", " "), "\n")
    return transform(
        F.filter(lines, lambda line, i: (i > 0) & line.contains(":")), parse_line
    )


def _read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw bytes of each ``file``, split on line feeds, in order and in one partition.

    The passthrough codec prevents Spark from splitting or decompressing files. With its own
    decompression, Spark would have to either fail on corrupt archives or also ignore storage read
    errors.
    """
    # Shaded Hadoop builds rename this option, so read its name from the codec class.
    suffix_option = getattr(spark._jvm, _PASSTHROUGH_CODEC).OPT_EXTENSION
    file_name = col("_metadata.file_name")
    file_id = xxhash64("_metadata.file_path")
    binary_df = spark.read.format("binaryFile").load(path)
    streamed_dfs = []
    for suffix in STREAMED_SUFFIXES:
        codec_options = {
            "io.compression.codecs": _PASSTHROUGH_CODEC,
            suffix_option: suffix,
        }
        lines = spark.read.options(**codec_options).text(path, lineSep="\n")
        streamed_dfs.append(
            lines.where(file_name.endswith(suffix)).select(
                file_id, lines.value.cast("binary")
            )
        )
        binary_df = binary_df.where(~file_name.endswith(suffix))
    return reduce(
        DataFrame.union, streamed_dfs, binary_df.select(file_id, "content")
    ).toDF("file", "line")


def _iter_file_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Buffer]]:
    """Yield consecutive ``(file_id, chunk)`` pairs for each file, with line feeds restored."""
    last_file_id = None
    for batch in batches:
        file_ids = batch["file"].to_numpy()
        data, offsets = arrays.flatten_bytes(
            pc.binary_join_element_wise(b"", batch["line"], b"\n")
        )
        for start, end in pairwise(
            [*np.flatnonzero(arrays.run_start_mask(file_ids)), len(file_ids)]
        ):
            is_new_file = file_ids[start] != last_file_id
            last_file_id = file_ids[start]
            yield last_file_id, data[offsets[start] + is_new_file : offsets[end]]


def _parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    frames, batch_bytes = [], 0
    for file_id, chunks in groupby(_iter_file_chunks(batches), lambda chunk: chunk[0]):
        for frame in _parse_file_frames(file_id, (data for _, data in chunks)):
            frames.append(frame)
            batch_bytes += len(frame[0]) + len(frame[2])
            if batch_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*frames)), _FRAME_SCHEMA)
                frames, batch_bytes = [], 0
    if frames:
        yield pa.record_batch(list(zip(*frames)), _FRAME_SCHEMA)


def _parse_file_frames(file_id: int, chunks: Iterable[Buffer]) -> Iterator[_Frame]:
    raw_stream = io.BufferedReader(_ChunkStream(chunks))
    if _GZIP_MAGIC not in raw_stream.peek().partition(b"WARC/")[0]:
        yield from _parse_frames(raw_stream)
        return
    gzip_reader = _GzipMemberReader(raw_stream)
    while True:
        yield from _parse_frames(
            io.BufferedReader(_ChunkStream(gzip_reader.up_to_damage()))
        )
        if gzip_reader.damage_at is None:
            return
        record_id = f"<urn:{UNREADABLE}:{file_id}:{gzip_reader.damage_at}>"
        yield f"WARC/1.1\nWARC-Type: {UNREADABLE}\nWARC-Record-ID: {record_id}\n", None, b"", True


def _parse_frames(stream: io.BufferedReader) -> Iterator[_Frame]:
    for line in stream:
        if not line.startswith(b"WARC/"):
            continue
        header_lines = [line]
        while (line := stream.readline()).strip():
            header_lines.append(line)
        warc_head = b"".join(header_lines)
        length_match = _CONTENT_LENGTH.search(warc_head)
        remaining_bytes = int(length_match[1]) if length_match else 0
        chunks = []
        while remaining_bytes and (
            chunk := stream.read(min(remaining_bytes, _BATCH_BYTES))
        ):
            chunks.append(chunk)
            remaining_bytes -= len(chunk)
        block = b"".join(chunks)
        http_match = _HTTP_HEAD.match(block)
        yield (
            warc_head.decode(errors="replace"),
            http_match and http_match[1].decode(errors="replace"),
            block[http_match.end() :] if http_match else block,
            remaining_bytes > 0 or not length_match,
        )


class _GzipMemberReader:
    """Decompresses a multi-member gzip file, resuming at the next member after corruption.

    The decompressor may read into later members before it detects that one is corrupt, so at least
    the last ``_BATCH_BYTES`` of its input stay buffered for rescanning.
    """

    def __init__(self, raw_stream: io.BufferedReader) -> None:
        self._stored = raw_stream
        self._held = bytearray()
        self._offset = 0
        self.damage_at: int | None = None

    def up_to_damage(self) -> Iterator[bytes]:
        """Yield decompressed bytes until EOF or a corrupt region, whose offset is ``damage_at``."""
        in_corrupt_region, self.damage_at = self.damage_at is not None, None
        while self._held or self._read_on():
            member_offset = self._offset
            try:
                for chunk in filter(None, self._member()):
                    in_corrupt_region = False
                    yield chunk
            except (zlib.error, EOFError):
                self._skip_to_next_member()
                if not in_corrupt_region:
                    self.damage_at = member_offset
                    return

    def _member(self) -> Iterator[bytes]:
        """Decompress one gzip member.

        The last chunk is withheld until the checksum passes, so a corrupt record is truncated.
        """
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        consumed = 0
        pending = b""
        while not decompressor.eof:
            if consumed == len(self._held) and not self._read_on():
                yield pending
                raise EOFError
            compressed = self._held[consumed : consumed + _GZIP_STEP_BYTES]
            consumed += len(compressed)
            if chunk := decompressor.decompress(compressed):
                yield pending
                pending = chunk
            if consumed > 2 * _BATCH_BYTES:
                consumed -= self._drop(_BATCH_BYTES)
        self._drop(consumed - len(decompressor.unused_data))
        yield pending

    def _skip_to_next_member(self) -> None:
        self._drop(1)
        while (magic_offset := self._held.find(_GZIP_MAGIC)) < 0:
            self._drop(max(0, len(self._held) - len(_GZIP_MAGIC)))
            if not self._read_on():
                magic_offset = len(self._held)
                break
        self._drop(magic_offset)

    def _read_on(self) -> bool:
        self._held += (chunk := self._stored.read(_GZIP_STEP_BYTES))
        return bool(chunk)

    def _drop(self, size: int) -> int:
        del self._held[:size]
        self._offset += size
        return size


class _ChunkStream(io.RawIOBase):
    """A readable stream over an iterable of byte chunks."""

    def __init__(self, chunks: Iterable[Buffer]) -> None:
        self._pieces = filter(len, map(memoryview, chunks))
        self._rest = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._rest or next(self._pieces, b"")
        size = min(len(buffer), len(chunk))
        buffer[:size], self._rest = chunk[:size], chunk[size:]
        return size
