"""Recover rows from files rejected by the importer. Runs in Python workers on the executors."""

from __future__ import annotations

import json
import re
import sys
import zlib
from collections.abc import Iterator
from contextlib import suppress
from itertools import chain, dropwhile, islice, repeat

from pyspark import cloudpickle

from wiretally.sources.reader import (
    BLOCK_SIZE,
    COMMENT_PREFIX,
    HEADER_PREFIX,
    FileInfo,
    FileOpener,
    normalize_column_name,
    get_header_problem,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GZIP_MAGIC = b"\x1f\x8b"
_COMPRESSED_CHUNK_BYTES = 1 << 14
_ROWS_PER_BLOCK = 1000
_JSON_PUNCTUATION = re.compile(r"[ \t]*([{:,}])[ \t]*")


def salvage(access: FileOpener, file: FileInfo) -> Iterator[FileInfo]:
    """Yield blocks of recoverable `rows` as (column, value) pairs, or a failure `reason`."""
    content, header = file["content"], None
    try:
        for line in _iter_valid_lines(content):
            if header is None and line.startswith(HEADER_PREFIX):
                header = line
    except zlib.error:
        yield {"reason": "damaged_gzip"}
        return
    columns = normalize_column_name(header or "").split("\t")[1:]
    if get_header_problem(columns) == "clashing_columns":
        yield {"reason": "clashing_columns"}
        return

    rows = (
        _parse_tsv_rows(_iter_valid_lines(content), columns)
        if columns
        else _parse_json_rows(_iter_valid_lines(content))
    )
    metadata = {"format": "tsv" if columns else "json", "first_row_no": 1}
    while block := list(islice(rows, _ROWS_PER_BLOCK)):
        size = sum(
            len(name) + len(value or "") for row in block for name, value in row.items()
        )
        yield {
            **metadata,
            "rows": [list(row.items()) for row in block],
            "nested_size": size,
        }
        metadata["first_row_no"] += len(block)
    if metadata["first_row_no"] == 1:
        yield {"reason": "no_rows"}


def _iter_valid_lines(content: bytes) -> Iterator[str]:
    """Yield non-empty, valid UTF-8 lines, dropping the partial last line of a truncated gzip."""
    if content.startswith(_GZIP_MAGIC):
        chunks = _decompress_gzip(content)
    else:
        chunks = (
            content[offset : offset + BLOCK_SIZE]
            for offset in range(0, len(content), BLOCK_SIZE)
        )
    partial_line = b""
    with suppress(EOFError):
        for chunk in chain(chunks, [b"\n"]):
            *lines, partial_line = (partial_line + chunk.replace(b"\r", b"\n")).split(
                b"\n"
            )
            for line in filter(None, lines):
                with suppress(UnicodeDecodeError):
                    yield line.decode()


def _decompress_gzip(content: bytes) -> Iterator[bytes]:
    """Decompress gzip members in chunks; raise `EOFError` if truncated, `zlib.error` if corrupt."""
    decompressor = None
    for offset in range(0, len(content), _COMPRESSED_CHUNK_BYTES):
        compressed = content[offset : offset + _COMPRESSED_CHUNK_BYTES]
        while compressed := compressed if decompressor else compressed.lstrip(b"\0"):
            if not decompressor and compressed[0] != _GZIP_MAGIC[0]:
                raise zlib.error("what follows a member is no gzip")
            decompressor = decompressor or zlib.decompressobj(16 + zlib.MAX_WBITS)
            yield decompressor.decompress(compressed)
            compressed = decompressor.unused_data
            decompressor = None if decompressor.eof else decompressor
    if decompressor:
        raise EOFError


def _parse_tsv_rows(
    lines: Iterator[str], columns: list[str]
) -> Iterator[dict[str, str]]:
    for line in dropwhile(lambda line: not line.startswith(HEADER_PREFIX), lines):
        if not line.startswith(COMMENT_PREFIX):
            yield dict(zip(columns, chain(line.split("\t"), repeat(""))))


def _parse_json_rows(lines: Iterator[str]) -> Iterator[dict[str, str | None]]:
    # Numbers are validated but not converted. `int` rejects non-JSON constants such as NaN.
    decoder = json.JSONDecoder(parse_int=len, parse_float=len, parse_constant=int)
    for line in lines:
        try:
            is_object = isinstance(decoder.decode(line), dict)
        except (ValueError, RecursionError):
            continue
        if is_object:
            tokens = _iter_json_keys_and_values(line, decoder)
            yield {
                normalize_column_name(name): value
                for name, value in zip(tokens, tokens)
            }


def _iter_json_keys_and_values(
    line: str, decoder: json.JSONDecoder
) -> Iterator[str | None]:
    """Yield alternating keys and values from a valid JSON object.

    Strings and nulls are decoded; all other values are returned as raw JSON text.
    """
    delimiter = _JSON_PUNCTUATION.match(line)
    while delimiter[1] != "}" and line[delimiter.end()] != "}":
        value, end = decoder.raw_decode(line, delimiter.end())
        if isinstance(value, str):
            yield value.encode(errors="replace").decode()
        else:
            yield None if value is None else line[delimiter.end() : end]
        delimiter = _JSON_PUNCTUATION.match(line, end)
