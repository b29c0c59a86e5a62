"""Convert legacy ARC crawl files to WARC, and read WARC files into a DataFrame.

Conversion streams each file twice. The first pass builds a digest index, which Spark uses to find
duplicate payloads. The second writes one WARC file per ARC file. Payloads are never shuffled, and
each task holds one record in memory at a time.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, regexp_replace, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wiretally.llm.arc_records import ArcReader, InvalidArchiveError
from wiretally.llm.warc_records import (
    WarcRecord,
    convert_arc_records,
    read_records,
    sha1,
    parse_sha1_digest,
)
from wiretally.operators.joins import lookup_join
from wiretally.session import checkpoint, checkpoint_with_metrics
from wiretally.sources.folders import to_absolute_path, list_all_files
from wiretally.sources.logfiles import map_files
from wiretally.sources.reader import FileInfo, FileOpener

_RECORD_SCHEMA = (
    "record_id string, record_type string, url string, date string, http_head string, "
    "payload_bytes bigint, payload_digest string"
)
_REPORT_SCHEMA = (
    "arc_path string, path string, arc_version int, records bigint, revisits bigint, "
    "skipped_bytes bigint, problem string"
)

# Errors caused by a corrupt or missing file. Any other error fails the task, so Spark retries it.
_ARCHIVE_READ_ERRORS = (
    InvalidArchiveError,
    EOFError,
    zlib.error,
    gzip.BadGzipFile,
    FileNotFoundError,
)
_MAX_TASKS = 100_000


def list_archives(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """List the relative `path` of each "arc" or "warc" file under `folder`, plain or gzipped."""
    files = list_all_files(spark, to_absolute_path(folder))
    return files.where(col("path").rlike(rf"\.{extension}(\.gz)?$")).select("path")


def convert_to_warc(
    arc_files: DataFrame,
    arc_dir: str,
    warc_dir: str,
    *,
    min_revisit_bytes: int = 1000,
    precedence: Column | None = None,
    compression_level: int = 3,
) -> DataFrame:
    """Convert ARC files to WARC, deduplicating response payloads across files.

    Each `path` is relative to `arc_dir` and is mirrored under `warc_dir`, which must be empty.
    `x.arc.gz` becomes `x.warc.gz`, with one gzip member per record, and `x.arc` becomes `x.warc`.

    Among responses with identical payloads of at least `min_revisit_bytes`, the one with the highest
    `precedence` keeps its payload and the rest become revisit records. `precedence` is an expression
    over the `read_warc` columns, and prefers the earliest record by default. Ties are broken by the
    highest path and offset. Exact duplicate records also become revisits.

    Writes the files eagerly and returns one report row per file: `arc_path`, the output `path`,
    `arc_version`, counts of `records` and `revisits`, `skipped_bytes` outside any record, and the
    error that stopped conversion, if any, as `problem`. Records read before an error are kept. Task
    retries are idempotent. Null paths, duplicate paths and other input columns are ignored.
    """
    source = to_absolute_path(arc_dir)
    target = to_absolute_path(warc_dir)
    if FileOpener(target).entries():
        raise FileExistsError(f"{warc_dir} is not empty")
    files, num_tasks = _repartition_by_file(arc_files)
    index = checkpoint(
        map_files(
            files, source, _index_file, ["path"], f"offset bigint, {_RECORD_SCHEMA}"
        )
    )

    if precedence is None:
        precedence = -regexp_replace("date", r"\D", "").cast("long")
    eligible = index.where("record_type = 'response'").where(
        col("payload_bytes") >= min_revisit_bytes
    )
    sort_key = struct(
        precedence.alias("precedence"), "path", "offset", "record_id", "url", "date"
    )
    originals = (
        eligible.groupBy("payload_digest")
        .agg(F.max(sort_key).alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    revisits = (
        lookup_join(
            eligible.drop("http_head", "url", "date"), originals, "payload_digest"
        )
        .where("record_id <> original.record_id")
        .select("path", "offset", "original.record_id", "original.url", "original.date")
    )

    # Each group is one file, so its size is bounded by that file's record count.
    plan = files.unionByName(revisits, allowMissingColumns=True).repartition(
        2 * num_tasks, "path"
    )
    report_schema = to_arrow_schema(StructType.fromDDL(_REPORT_SCHEMA))

    def convert_group(group: pa.Table) -> pa.Table:
        report = _convert_file(source, target, group.to_pylist(), compression_level)
        return pa.Table.from_pylist([report], report_schema)

    return checkpoint(plan.groupBy("path").applyInArrow(convert_group, _REPORT_SCHEMA))


def read_warc(
    warc_files: DataFrame, warc_dir: str, *, with_payload: bool = False
) -> DataFrame:
    """Read WARC files into one row per record. Each `path` is relative to `warc_dir`.

    Returns `path`, `record_id`, `record_type`, `url`, `date`, `http_head`, `refers_to`,
    `payload_bytes`, `payload_digest` (hex SHA-1) and, if `with_payload` is set, `payload`. Revisit
    records have their declared digest and a null size; see `resolve_revisits`.

    `problem` reports a block digest mismatch. A corrupt file ends with a row that has only `path`
    and `problem` set. Null paths, duplicate paths and other input columns are ignored.
    """
    read_file = partial(_read_file, with_payload=with_payload)
    schema = (
        f"{_RECORD_SCHEMA}, refers_to string, problem string"
        + ", payload binary" * with_payload
    )
    return map_files(
        _repartition_by_file(warc_files)[0],
        to_absolute_path(warc_dir),
        read_file,
        ["path"],
        schema,
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct holding the given `columns` of the referenced record.

    The struct is null if there is no matching record. Revisits inherit the original's payload size.
    """
    records = checkpoint(records.drop("original"))
    referenced_ids = records.selectExpr("refers_to AS record_id").dropna().distinct()
    originals = (
        records.join(referenced_ids, "record_id", "left_semi")
        .dropDuplicates(["record_id"])
        .select("record_id", struct(*dict.fromkeys(["payload_bytes", *columns])))
        .toDF("refers_to", "original")
    )
    size = coalesce("payload_bytes", "original.payload_bytes")
    return lookup_join(records, originals, "refers_to", "left").withColumn(
        "payload_bytes", size
    )


@contextmanager
def new_file(folder: str, path: str) -> Iterator[BinaryIO]:
    """Open a hidden temporary file for writing, and rename it to `path` on success."""
    fs, base = FileOpener(folder).located
    parent = f"{base}/{path}".rpartition("/")[0]
    temp_path = f"{parent}/_draft-{uuid.uuid4().hex}"
    fs.create_dir(parent)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, f"{base}/{path}")


def _repartition_by_file(files: DataFrame) -> tuple[DataFrame, int]:
    """Repartition the distinct paths and return them with the task count.

    A list of paths is so small that Spark would otherwise process every file in a single task.
    """
    paths, metrics = checkpoint_with_metrics(
        files.select("path").dropna().distinct(), n=count("*")
    )
    num_tasks = min(max(metrics["n"], 1), _MAX_TASKS)
    return paths.repartitionByRange(num_tasks, "path"), num_tasks


@contextmanager
def _open_decompressed(access: FileOpener, path: str) -> Iterator[BinaryIO]:
    with access.open({"path": path}) as raw:
        stream = io.BufferedReader(raw, 1 << 20)
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2).startswith(b"\x1f\x8b")
            else stream
        )


def _warc_path(arc_path: str) -> str:
    return re.sub(r"(?:\.arc|())(\.gz|)\Z", _warc_suffix, arc_path, count=1)


def _warc_suffix(ending: re.Match) -> str:
    """Return the output suffix. Names without `.arc` get `.converted` to avoid collisions."""
    return (".warc" if ending[1] is None else ".converted.warc") + ending[2]


def _record_metadata(record: WarcRecord, with_payload: bool = False) -> FileInfo:
    fields = {name.lower(): value for name, value in record.fields.items()}
    http_head, payload = record.split()
    is_revisit = fields.get("warc-type") == "revisit"
    declared_digest = fields.get("warc-payload-digest", "")
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to": fields.get("warc-refers-to"),
        "http_head": http_head.decode("latin-1"),
        "payload_bytes": None if is_revisit else len(payload),
        "payload_digest": (
            parse_sha1_digest(declared_digest) if is_revisit else sha1(payload).hex()
        ),
        "payload": payload if with_payload and not is_revisit else None,
    }


def _index_file(access: FileOpener, file: FileInfo) -> Iterator[FileInfo]:
    """Yield the offset and metadata of each record in an ARC file.

    Read errors are suppressed because the second pass hits the same error and reports it.
    """
    with suppress(*_ARCHIVE_READ_ERRORS), _open_decompressed(
        access, file["path"]
    ) as stream:
        for offset, record in convert_arc_records(ArcReader(stream), file["path"], ""):
            yield {"offset": offset, **_record_metadata(record)}


def _convert_file(
    source: str, target: str, plan_rows: list[FileInfo], level: int
) -> FileInfo:
    arc_path = plan_rows[0]["path"]
    originals = {
        row["offset"]: (row["record_id"], row["url"], row["date"]) for row in plan_rows
    }
    report = {
        "arc_path": arc_path,
        "path": _warc_path(arc_path),
        "records": 0,
        "revisits": 0,
    }
    with new_file(target, report["path"]) as output:
        for offset, record in _convert_records_with_report(FileOpener(source), report):
            if record.fields["WARC-Type"] != "warcinfo":
                record = record.with_payload_digest()
                report["records"] += 1
            if offset in originals:
                record = record.as_revisit(*originals[offset])
                report["revisits"] += 1
            serialised, is_gzipped = record.serialised(), arc_path.endswith(".gz")
            output.write(
                gzip.compress(serialised, level, mtime=0) if is_gzipped else serialised
            )
    return report


def _convert_records_with_report(
    access: FileOpener, report: FileInfo
) -> Iterable[tuple[int, WarcRecord]]:
    """Yield converted records up to the first read error, adding stats and errors to `report`."""
    reader = None
    try:
        with _open_decompressed(access, report["arc_path"]) as stream:
            reader, warc_name = ArcReader(stream), report["path"].rpartition("/")[2]
            for offset, record in convert_arc_records(
                reader, report["arc_path"], warc_name
            ):
                yield offset, record
                if "WARC-Truncated" in record.fields:
                    raise EOFError("the file ends inside a record")
    except _ARCHIVE_READ_ERRORS as error:
        report["problem"] = f"{type(error).__name__}: {error}"
    if reader:
        report.update(arc_version=reader.version, skipped_bytes=reader.skipped_bytes)


def _read_file(
    access: FileOpener, file: FileInfo, with_payload: bool
) -> Iterator[FileInfo]:
    try:
        with _open_decompressed(access, file["path"]) as stream:
            for record in read_records(stream):
                declared_digest = parse_sha1_digest(
                    record.fields.get("Warc-Block-Digest", "")
                )
                is_valid = declared_digest in (None, sha1(record.block).hex())
                problem = (
                    None if is_valid else "the block does not have its stated digest"
                )
                yield {**_record_metadata(record, with_payload), "problem": problem}
    except _ARCHIVE_READ_ERRORS as error:
        yield {"problem": f"{type(error).__name__}: {error}"}
