"""WARC archives as a Spark data source named ``warc``, for reading and writing.

Writing: each task writes its own files and rolls to a new one at ``max_file_bytes``. When all tasks have
succeeded, a ``_files-`` list names what they wrote, so files of lost or repeated attempts are never read. Each append adds a
list; an overwrite adds one that stands in for the lists before it, whose files stay until their owner deletes them.

Reading: a partition is a file. Folders without such lists are read whole, ``.warc.gz`` files included. Only a record's headers
are parsed at first; the payload is skipped by seeking past it if the record is filtered out or the schema asked for
has no ``payload``. Filters on text columns are taken over from Spark, which needs the session setting
``spark.sql.python.filterPushdown.enabled``; :func:`read_archives` turns it on.

Records have these columns, all nullable: ``record_id``, ``record_type``, ``target_uri``, ``refers_to``,
``date``, ``payload_digest`` (hex SHA-1), ``payload_length`` (both of the full payload, also where a revisit record leaves
it out) and ``payload``: the body of an HTTP message, or the whole content of records of other types. A null payload of a response is written as an empty one. Header values lose line breaks.
"""

from __future__ import annotations

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition,
                                    StringStartsWith, WriterCommitMessage)
from pyspark.sql.types import StructType

HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "date": "WARC-Date", "payload_digest": "WARC-Payload-Digest",
           "payload_length": "WARC-Payload-Length"}
SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, date string, "
          "payload_digest string, payload_length bigint, payload binary")
FILE_LIST = "_files-"
#: Names that Spark has for stores which pyarrow calls otherwise.
_SCHEMES = {"s3a://": "s3://", "s3n://": "s3://", "dbfs:/": "/dbfs/"}
BATCH_BYTES = 8_000_000
_IN_BRACKETS = ("record_id", "refers_to")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    for ours, theirs in _SCHEMES.items():
        path = theirs + path.removeprefix(ours) if path.startswith(ours) else path
    return fs.FileSystem.from_uri(path if ":/" in path else f"file://{path}")


def _names(store: fs.FileSystem, root: str) -> list[str]:
    return sorted(f.base_name for f in store.get_file_info(fs.FileSelector(root)) if f.is_file)


def record_bytes(row: dict) -> bytes:
    """One record; a response carries the deflated payload as an HTTP message, a revisit none."""
    lines = ["WARC/1.1"]
    for column, header in HEADERS.items():
        value = row.get(column)
        if value is not None:
            value = " ".join(str(value).splitlines()).strip()
            value = f"<{value}>" if column in _IN_BRACKETS else f"sha1:{value}" if column == "payload_digest" else value
            lines.append(f"{header}: {value}")
    http, body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n", b""
    if row.get("record_type") != "revisit":
        body = zlib.compress(row.get("payload") or b"", 1)
        http += b"Content-Encoding: deflate\r\nContent-Length: %d\r\n" % len(body)
    content = http + b"\r\n" + body
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(content)}"]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + content + b"\r\n\r\n"


def read_headers(file) -> dict[str, str] | None:
    """Header fields up to the empty line, names in lower case; None at the end of the file."""
    line = file.readline()
    while line in (b"\r\n", b"\n"):
        line = file.readline()
    if not line:
        return None
    fields = {"": line.decode("utf-8", "replace").strip()}
    while (line := file.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def decode_payload(content: bytes) -> bytes:
    """The body of an HTTP message, inflated if it says so."""
    head, _, body = content.partition(b"\r\n\r\n")
    coding = [line.partition(b":")[2].strip().lower() for line in head.split(b"\r\n") if line.lower().startswith(b"content-encoding:")]
    return zlib.decompress(body, 47) if coding and coding[0] in (b"deflate", b"gzip") else body


@dataclass
class WrittenFiles(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str, max_file_bytes: int, overwrite: bool):
        self.path, self.max_file_bytes, self.overwrite = path.rstrip("/"), max_file_bytes, overwrite

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        store, root = _open(self.path)
        store.create_dir(root, recursive=True)
        names: list[str] = []
        out, size = None, 0
        for batch in iterator:
            for at in range(0, len(batch), 256):
                for row in batch.slice(at, 256).to_pylist():
                    if out is None or size >= self.max_file_bytes:
                        if out:
                            out.close()
                        names.append(f"part-{uuid.uuid4().hex}.warc")
                        out, size = store.open_output_stream(f"{root}/{names[-1]}"), 0
                    record = record_bytes(row)
                    out.write(record)
                    size += len(record)
        if out:
            out.close()
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        store, root = _open(self.path)
        store.create_dir(root, recursive=True)
        replaced = [name for name in _names(store, root) if name.startswith(FILE_LIST)] if self.overwrite else []
        with store.open_output_stream(f"{root}/{FILE_LIST}{uuid.uuid4().hex}") as out:
            out.write(json.dumps({"files": sorted(name for m in messages if m for name in m.names), "replaced": replaced}).encode())

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        store, root = _open(self.path)
        for name in (name for m in messages if m for name in m.names):
            store.delete_file(f"{root}/{name}")


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.columns = path.rstrip("/"), schema.names
        self.tests: list[tuple[str, str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if column not in HEADERS or column == "payload_length" or not isinstance(f, (EqualTo, In, StringStartsWith)):
                yield f
            elif isinstance(f, StringStartsWith):
                self.tests.append((column, "starts", (f.value,)))
            else:
                self.tests.append((column, "is", tuple(f.value) if isinstance(f, In) else (f.value,)))

    def partitions(self) -> list[InputPartition]:
        store, root = _open(self.path)
        names = _names(store, root)
        lists = {name: json.loads(store.open_input_stream(f"{root}/{name}").read()) for name in names if name.startswith(FILE_LIST)}
        replaced = {name for found in lists.values() for name in found["replaced"]}
        written = [file for name, found in lists.items() if name not in replaced for file in found["files"]]
        return [InputPartition(name) for name in (written if lists else names) if name.endswith((".warc", ".warc.gz"))]

    def _wanted(self, row: dict) -> bool:
        return all((value := row[column]) is not None
                   and (value.startswith(values[0]) if how == "starts" else value in values)
                   for column, how, values in self.tests)

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None or partition.value is None:
            return
        store, root = _open(self.path)
        kinds = {"payload": pa.binary(), "payload_length": pa.int64()}
        schema = pa.schema([(c, kinds.get(c, pa.string())) for c in self.columns])
        rows, size = [], 0
        file = store.open_input_file(f"{root}/{partition.value}")
        with io.BufferedReader(gzip.GzipFile(fileobj=file) if partition.value.endswith(".gz") else file, 1 << 20) as stream:
            while (fields := read_headers(stream)) is not None:
                row = {column: fields.get(header.lower()) for column, header in HEADERS.items()}
                for column in _IN_BRACKETS:
                    row[column] = row[column] and row[column].removeprefix("<").removesuffix(">")
                row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
                row["payload_length"] = row["payload_length"] and int(row["payload_length"])
                length = int(fields.get("content-length", 0))
                wanted = self._wanted(row)
                if wanted and "payload" in self.columns and row["record_type"] != "revisit":
                    content = stream.read(length)
                    is_http = fields.get("content-type", "").lower().startswith("application/http")
                    row["payload"] = decode_payload(content) if is_http else content
                    size += len(row["payload"])
                else:
                    stream.seek(length, io.SEEK_CUR)
                if wanted:
                    rows.append({c: row.get(c) for c in self.columns})
                    size += 200
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)`` and ``df.write.format("warc").save(folder)``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], int(self.options.get("max_file_bytes", 256 << 20)), overwrite)


def page_records(pages: DataFrame, min_payload: int = 1000, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """A record per page, where repeated payloads of ``min_payload`` bytes or more are stored once.

    The page with the largest id holds the payload as a response; the others revisit it. Of fully repeated
    rows (same id and payload) one is the response. A null id is the smallest. The decision is taken on digests, so each
    payload moves once, keyed by digest and id, which no popular payload can make uneven.
    """
    known = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                         F.encode(F.coalesce(F.col(html_col), F.lit("")), "utf-8").alias("payload"))
    known = known.select("*", F.sha1("payload").alias("digest"), F.octet_length("payload").cast("bigint").alias("length"),
                         F.coalesce(F.col("page_id").cast("bigint"), F.lit(-(1 << 63))).alias("key"))
    slim = known.filter(F.col("length") >= min_payload).select("digest", "key")
    shared = slim.groupBy("digest").agg(F.max("key").alias("keeper"), F.count("*").alias("n")).filter("n > 1").drop("n")
    decided = slim.join(shared, "digest").distinct()
    number = F.expr("row_number() over (partition by digest, key order by url)")
    rows = known.join(decided, ["digest", "key"], "left").withColumn("copy", number)
    revisit = F.col("keeper").isNotNull() & ((F.col("key") != F.col("keeper")) | (F.col("copy") > 1))
    name = lambda key: F.concat(F.lit("urn:page:"), F.when(key == -(1 << 63), "").otherwise(key.cast("string")))
    return rows.select(
        name(F.col("key")).alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.when(revisit, name(F.col("keeper"))).alias("refers_to"),
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"), F.col("digest").alias("payload_digest"),
        F.col("length").alias("payload_length"), F.when(~revisit, F.col("payload")).alias("payload"))


def write_archives(records: DataFrame, path: str) -> None:
    """Write records to a new folder of WARC files that every executor can reach."""
    records.sparkSession.dataSource.register(WarcDataSource)
    records.write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str, schema: str = SCHEMA) -> DataFrame:
    """The records of a folder of WARC files; leave ``payload`` out of the schema to skip all payloads."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").schema(schema).load(path)

