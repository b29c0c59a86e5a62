"""Inspect raw log files and parse them into DataFrames of lines or rows.

Each function takes a DataFrame of files. If `base` is set, each `path` is opened relative to it;
otherwise the bytes are read from the `content` column, as in an archive table.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wiretally.sources import reader

# Spark SQL predicate that checks whether a `line` after the header is a data row.
IS_DATA_LINE = f"line <> '' AND NOT startswith(line, '{reader.COMMENT_PREFIX}')"

_READER_INPUTS = (
    "folder",
    "path",
    "content",
    "expected_hash",
    "file_hash",
    "bytes_read",
)
_INSPECTION_SCHEMA = (
    "file_hash string, text_hash string, bytes_read bigint, columns array<string>, "
    "lines_before_header bigint, data_rows bigint, error string, problem string"
)


def map_files(
    files: DataFrame,
    base: str | None,
    action: Callable[[reader.FileOpener, reader.FileInfo], Iterator[reader.FileInfo]],
    keep_columns: Sequence[str],
    added_ddl: str,
) -> DataFrame:
    """Apply a `reader` action to each file, returning `keep_columns` and those in `added_ddl`."""
    input_columns = [name for name in _READER_INPUTS if name in files.columns]
    added_schema = StructType.fromDDL(added_ddl)
    map_batches = partial(
        reader.map_files,
        action=action,
        base=base,
        inputs=input_columns,
        kept=list(keep_columns),
        added=to_arrow_schema(added_schema),
    )
    output_schema = StructType(
        [*(files.schema[name] for name in keep_columns), *added_schema]
    )
    return files.selectExpr(*dict.fromkeys([*keep_columns, *input_columns])).mapInArrow(
        map_batches, output_schema
    )


def inspect_files(
    files: DataFrame,
    keep_columns: Sequence[str],
    base: str | None = None,
    quoted_cells: bool = False,
    hash_text: bool = False,
) -> DataFrame:
    """Validate each file and extract its metadata in a single pass.

    Adds `file_hash` (MD5 of the stored bytes), `columns` (lowercased header names with dots
    replaced by underscores), `data_rows`, and a `problem` code if the file cannot be loaded:
    'unreadable' (see `error`), 'no_header' or 'clashing_columns'. With `hash_text`, `text_hash`
    is the hash of the decompressed bytes.
    """
    action = partial(reader.inspect, quoted=quoted_cells, hash_text=hash_text)
    return map_files(files, base, action, keep_columns, _INSPECTION_SCHEMA)


def read_lines(
    files: DataFrame,
    keep_columns: Sequence[str],
    base: str | None = None,
    spread_over: int | None = None,
) -> DataFrame:
    """Return each `line` after the header of the inspected files, with its `line_no` in the file.

    A file with no such lines produces one row with both columns null.

    Only decompression is limited to one task per file. `spread_over` repartitions the text into
    that many partitions before splitting lines, which helps with files too large for one task.
    """
    blocks_df = map_files(
        files,
        base,
        reader.read_blocks,
        keep_columns,
        "first_line_no bigint, text string",
    )
    if spread_over:
        blocks_df = blocks_df.repartition(spread_over, "path", "first_line_no")
    lines_df = blocks_df.selectExpr(
        "*", "posexplode_outer(split(text, '\n')) AS (place, line)"
    )
    return lines_df.selectExpr(
        *keep_columns, "first_line_no + place AS line_no", "line"
    )


def read_rows(
    files: DataFrame,
    columns: Mapping[str, str],
    base: str | None = None,
    quoted_cells: bool = False,
    spread_over: int | None = None,
) -> DataFrame:
    """Parse inspected files into rows with `_source_path` and string columns matched by name.

    `columns` maps header names to output names. Columns missing from a file are null, short rows
    are padded with '', and extra fields are dropped. With `quoted_cells`, a field starting with a
    double quote extends to the closing quote, and the output also includes `_row_no`.
    """
    header_names = from_json(lit(json.dumps(list(columns))), "array<string>")
    positions_expr = (
        "transform(_names, name -> int(array_position(columns, name)) - 1) AS _places"
    )
    files = files.withColumn("_names", header_names).selectExpr(
        "*", positions_expr, "size(columns) AS _width"
    )
    keep_columns = ["path", "_places", "_width"]
    if quoted_cells:
        block_schema = "first_row_no bigint, records array<array<string>>"
        blocks_df = map_files(
            files, base, reader.read_quoted_records, keep_columns, block_schema
        )
        if spread_over:
            blocks_df = blocks_df.repartition(spread_over, "path", "first_row_no")
        rows_df = blocks_df.selectExpr("*", "posexplode(records) AS (place, cells)")
        rows_df = rows_df.selectExpr(
            *keep_columns, "first_row_no + place AS row_no", "cells"
        )
        padded_fields_expr = "concat(cells, array_repeat('', _width))"
    else:
        rows_df = read_lines(files, keep_columns, base, spread_over).where(IS_DATA_LINE)
        padded_fields_expr = (
            "split(concat(line, repeat('\t', _width)), '\t', _width + 1)"
        )
    # Any more logic per column would make the generated method too large for the JVM to compile.
    column_exprs = (
        f"get(cells, get(_places, {i})) AS `{name}`"
        for i, name in enumerate(columns.values())
    )
    row_number_exprs = ["row_no AS _row_no"] if quoted_cells else []
    rows_df = rows_df.withColumn("cells", expr(padded_fields_expr))
    return rows_df.selectExpr("path AS _source_path", *row_number_exprs, *column_exprs)


def read_log(
    files: DataFrame,
    schema: StructType,
    base: str | None = None,
    reports_dir: str | None = None,
) -> DataFrame:
    """Read the valid files as a log table without persisting the rows.

    If `reports_dir` is set, a report is written there for each invalid file.
    """
    keep_columns = ["path"] if base else ["path", "content"]
    if reports_dir:
        action = partial(
            reader.inspect_and_report, reports=reader.FileOpener(reports_dir)
        )
        inspected_df = map_files(files, base, action, keep_columns, _INSPECTION_SCHEMA)
    else:
        inspected_df = inspect_files(files, keep_columns, base)
    valid_df = inspected_df.where("problem IS NULL")
    return read_rows(valid_df, {name: name for name in schema.names}, base).drop(
        "_source_path"
    )
