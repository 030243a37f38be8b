"""The ``warc`` format for ``spark.read`` and ``DataFrame.write``, as a Python data source.

A path is a file or directory on any PyArrow-supported file system that all executors can access.
"""

from __future__ import annotations

import io
import os
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    Filter,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicweir.llm.batches import slice_by_size
from topicweir.llm.warc import predicates
from topicweir.llm.warc.records import (
    CorruptArchiveError,
    format_record,
    gzip_member,
    payload_digest,
    scan_records,
    parse_http_message,
)

# WARC headers that are exposed as top-level columns.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}

# Metadata columns need only a record's headers; block columns require reading its content block.
_METADATA_COLUMNS = {
    "path": "string",
    "offset": "bigint",
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "content_length": "bigint",
}
_BLOCK_COLUMNS = {"http_status": "int", "payload": "binary"}
_COLUMNS = {**_METADATA_COLUMNS, "headers": "map<string, string>", **_BLOCK_COLUMNS}

_HTTP_RESPONSE = "application/http; msgtype=response"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_PARTITION_BYTES = 128 << 20
_FILE_BYTES = 128 << 20
_BATCH_BYTES = 4 << 20

# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
_FILE_OPEN_COST_BYTES = 4 << 20


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` data source with a session and enable filter pushdown.

    Call this in each thread that uses the format. Spark looks up Python data sources in the
    thread's active session, and a new thread has none.
    """
    jvm_session_class = getattr(spark._jvm, "org.apache.spark.sql.classic.SparkSession")
    jvm_session_class.setActiveSession(spark._jsparkSession)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


class WarcDataSource(DataSource):
    """Data source for WARC archives, with one row per record.

    Missing headers are null, and ``headers`` holds all headers keyed by lowercase name.

    The reader loads every ``.warc`` and ``.warc.gz`` file under the path and fails on a corrupt
    file. The schema may be a subset of the columns. Files are packed into partitions of up to
    ``partitionBytes``, and into at least ``minPartitions`` if there are that many files.
    Reload for each set of filters, or use :func:`~topicweir.llm.warc.pages.read_archives`.

    The writer accepts the header columns, ``headers`` for additional headers, and ``payload``;
    only ``record_type`` is required. It appends files of about ``fileBytes``, gzipped per record
    unless ``compression`` is ``none``, and never deletes existing files.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {data_type}" for name, data_type in _COLUMNS.items())

    def reader(self, schema: StructType) -> WarcReader:
        if unknown := set(schema.names) - set(_COLUMNS):
            raise ValueError(f"archives have no columns {sorted(unknown)}")
        return WarcReader(schema, dict(self.options))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; write in append mode")
        return WarcWriter(dict(self.options))


class WarcReader(DataSourceReader):
    """Parses record headers, and reads a block only if the filters pass and the schema needs it."""

    def __init__(self, schema: StructType, options: Mapping[str, str]):
        self._schema, self._options = schema, options
        self._conditions: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> list[Filter]:
        self._conditions = [
            x for x in filters if predicates.is_supported(x, _METADATA_COLUMNS)
        ]
        return [x for x in filters if not predicates.is_supported(x, _METADATA_COLUMNS)]

    def partitions(self) -> list[InputPartition]:
        path_filters = [
            x for x in self._conditions if predicates.is_supported(x, ["path"])
        ]
        files = [
            file
            for file in _list_archive_files(self._options["path"])
            if all(
                predicates.evaluate(condition, {"path": file.path})
                for condition in path_filters
            )
        ]
        costs = np.array([file.size + _FILE_OPEN_COST_BYTES for file in files])
        bytes_per_partition = int(costs.sum()) // int(
            self._options.get("minpartitions", 1)
        )
        max_bytes = min(
            int(self._options.get("partitionbytes", _PARTITION_BYTES)),
            bytes_per_partition,
        )
        groups = [
            [file.path for file in files[split]]
            for split in slice_by_size(costs, max_bytes)
        ]
        return [InputPartition(paths) for paths in groups or [[]]]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = []
        n_bytes = 0
        for row in chain.from_iterable(map(self._wanted_rows, partition.value)):
            rows.append(row)
            n_bytes += len(row.get("payload", b"")) + 128 * len(row["headers"])
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _wanted_rows(self, path: str) -> Iterator[dict]:
        needs_block = not _BLOCK_COLUMNS.keys().isdisjoint(self._schema.names)
        file_system, _ = _resolve_filesystem(self._options["path"])
        with io.BufferedReader(file_system.open_input_file(path), 1 << 20) as file:
            try:
                for offset, headers, read_block in scan_records(file):
                    row = {
                        key: headers.get(name.lower())
                        for key, name in HEADER_COLUMNS.items()
                    }
                    length = int(headers["content-length"])
                    row.update(
                        path=path, offset=offset, content_length=length, headers=headers
                    )
                    if all(
                        predicates.evaluate(condition, row)
                        for condition in self._conditions
                    ):
                        yield (
                            row | _parse_block(row, read_block())
                            if needs_block
                            else row
                        )
            except CorruptArchiveError as error:
                raise CorruptArchiveError(f"{path}: {error}") from error


@dataclass
class _WarcCommitMessage(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes to a hidden staging directory; the commit publishes one attempt's files per task."""

    def __init__(self, options: Mapping[str, str]):
        compression = options.get("compression", "gzip")
        if compression not in ("gzip", "none"):
            raise ValueError(f"compression must be gzip or none, not {compression}")
        self._path = options["path"]
        self._is_compressed = compression == "gzip"
        self._file_bytes = int(options.get("filebytes", _FILE_BYTES))
        self._staging = f"_staging-{uuid.uuid4().hex}"
        self._date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        file_system, output_dir = _resolve_filesystem(self._path)
        file_system.create_dir(f"{output_dir}/{self._staging}")
        chunks = (
            batch[i : i + 256] for batch in iterator for i in range(0, len(batch), 256)
        )
        records = (self._record(row) for chunk in chunks for row in chunk.to_pylist())
        file_names = []
        for first_record in records:
            file_names.append(
                f"part-{uuid.uuid4().hex}.warc{'.gz' * self._is_compressed}"
            )
            path = f"{output_dir}/{self._staging}/{file_names[-1]}"
            with file_system.open_output_stream(
                path, None, buffer_size=1 << 20
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self._file_bytes:
                        break
        return _WarcCommitMessage(file_names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        file_system, output_dir = _resolve_filesystem(self._path)
        file_system.create_dir(output_dir)
        for name in chain.from_iterable(message.names for message in messages):
            file_system.move(
                f"{output_dir}/{self._staging}/{name}", f"{output_dir}/{name}"
            )
        self._remove_staging()

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        self._remove_staging()

    def _remove_staging(self) -> None:
        file_system, output_dir = _resolve_filesystem(self._path)
        if (
            file_system.get_file_info(f"{output_dir}/{self._staging}").type
            == fs.FileType.Directory
        ):
            file_system.delete_dir(f"{output_dir}/{self._staging}")

    def _record(self, row: dict) -> bytes:
        """Serialize a row. Responses and revisits get HTTP headers; revisits omit the body."""
        record_type = row["record_type"] or "resource"
        payload = row.get("payload")
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
            "WARC-Date": self._date,
            **{
                name: row[key]
                for key, name in HEADER_COLUMNS.items()
                if row.get(key) is not None
            },
        }
        if payload is not None:
            headers.setdefault("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}")
        block = payload or b""
        if record_type == "revisit":
            headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        if record_type in ("response", "revisit"):
            headers["Content-Type"] = _HTTP_RESPONSE
            http_head = f"HTTP/1.1 {row.get('http_status') or 200} \r\nContent-Length: {len(block)}"
            block = f"{http_head}\r\n\r\n".encode() + (
                block if record_type == "response" else b""
            )
        reserved = {name.lower() for name in headers} | {
            "content-length",
            "warc-block-digest",
        }
        for name, value in row.get("headers") or ():
            if value is not None and name.lower() not in reserved:
                headers[name] = value
        record = format_record(headers, block)
        return gzip_member(record) if self._is_compressed else record


def _parse_block(row: dict, block: bytes) -> dict:
    is_http = (row["content_type"] or "").lower().startswith("application/http")
    return dict(
        zip(_BLOCK_COLUMNS, parse_http_message(block) if is_http else (None, block))
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").strip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(path.rstrip("/"))
    return fs.LocalFileSystem(), os.path.abspath(path)


def _list_archive_files(path: str) -> list[fs.FileInfo]:
    """List the file at ``path`` or the archives under it, skipping ``_``/``.``-prefixed names."""
    file_system, root = _resolve_filesystem(path)
    if (root_info := file_system.get_file_info(root)).is_file:
        return [root_info]
    entries = file_system.get_file_info(fs.FileSelector(root, recursive=True))
    return [
        file
        for file in sorted(entries, key=lambda file: file.path)
        if file.is_file
        and file.path.endswith((".warc", ".warc.gz"))
        and not any(marker in file.path.removeprefix(root) for marker in ("/_", "/."))
    ]
