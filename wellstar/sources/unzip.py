"""Executor-side decoding of zip files, the only input format Spark cannot read natively.

Each member is decompressed and parsed once, block by block, so task memory does not grow with file size.
These functions are pickled by value and must not import anything else from this package.
"""

from __future__ import annotations

import csv
import io
import lzma
import re
import string
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import chain, islice
from typing import IO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.csv import ConvertOptions, InvalidRow, ParseOptions, ReadOptions, read_csv
from pyarrow.fs import FileSystem

CHUNK_LINES = 10_000
BLOCK_BYTES = 2**20

# Records longer than this are assumed to contain an unterminated quote.
MAX_RECORD_BYTES = 2**28

# Number of trailing bytes of a nested zip to cache in memory.
HELD_ZIP_BYTES = 64 * 2**20

# Maps headers in the monthly volume CSV to raw filing columns.
CSV_COLUMNS = {
    "OperatorBAID": "operator_baid",
    "FromToIDIdentifier": "from_to_id",
    "ProductionMonth": "production_month",
    "ProductID": "product_id",
    "ActivityID": "activity_id",
    "Volume": "volume",
    "ReportingFacilityID": "facility_id",
}
REQUIRED_CSV_COLUMNS = ("ProductionMonth", "Volume")

# Each archive emits its data rows (null status), followed by one status row. A failed archive
# still emits the rows read before the error.
UNPACKED_SCHEMA = pa.schema(
    [("archive_id", pa.int64()), ("file_month", pa.string())]
    + [("status", pa.string()), ("line_count", pa.int64()), ("reason", pa.string())]
    + [(column, pa.string()) for column in CSV_COLUMNS.values()]
)

# Exceptions raised for corrupt, encrypted or unsupported content.
ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    csv.Error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# A quote opens a quoted field only at the start of the field; elsewhere it is a literal character.
_RECORD = re.compile(
    rb'(?:[^"\r\n]++|(?<![^,\r\n])"(?:[^"]++|"")*+"|(?<=[^,\r\n])")*+[\r\n]'
)
_RECORDS = re.compile(b"(?:%b)*+" % _RECORD.pattern)


class StorageError(Exception):
    """A storage read failed. The archive itself may be valid, so the task must fail instead of rejecting it."""


@contextmanager
def _wrap_storage_errors(location: str) -> Iterator[None]:
    try:
        yield
    except (OSError, pa.ArrowException) as error:
        raise StorageError(f"Cannot read {location}: {error}") from error


class _RandomAccess(io.RawIOBase):
    """Base class for seekable, read-only files. Subclasses set `size` and implement `read_at`."""

    size = position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if (target := offset + (0, self.position, self.size)[whence]) < 0:
            raise OSError("the zip points before its start")
        self.position = target
        return target

    def readinto(self, buffer: memoryview) -> int:
        bytes_to_read = min(len(buffer), self.size - self.position)
        data = self.read_at(self.position, bytes_to_read) if bytes_to_read > 0 else b""
        buffer[: len(data)] = data
        self.position += len(data)
        return len(data)


class _LandedFile(_RandomAccess):
    """Random-access reader for a file on any Arrow-supported filesystem."""

    def __init__(self, file: pa.NativeFile, location: str) -> None:
        self._file = file
        self._location = location
        self.size = file.size()

    def read_at(self, offset: int, count: int) -> bytes:
        with _wrap_storage_errors(self._location):
            return self._file.read_at(count, offset)


class _InnerZip(_RandomAccess):
    """Random-access reader for a nested zip.

    A nested zip is only available as a stream, but its central directory is at the end, so the tail is
    cached. A typical archive fits entirely in the cache; the rest of a larger one is decompressed again
    on read.
    """

    def __init__(self, outer_zip: zipfile.ZipFile) -> None:
        self._stream = _open_first_member(outer_zip)
        self.size = outer_zip.infolist()[0].file_size
        self._held_from = max(self.size - HELD_ZIP_BYTES, 0)
        self._stream.seek(self._held_from)
        self._held = self._stream.read(self.size - self._held_from)

    def read_at(self, offset: int, count: int) -> bytes:
        if (start := offset - self._held_from) >= 0:
            return self._held[start : start + count]
        self._stream.seek(offset)
        return self._stream.read(min(count, -start))


@contextmanager
def _open_zip(content: bytes | None, location: str | None) -> Iterator[zipfile.ZipFile]:
    """Open a zip from `content`, or from `location` if it was too large for a binary column."""
    if location is None:
        if content is None:
            raise ValueError("the download is empty")
        yield zipfile.ZipFile(io.BytesIO(content))
        return
    with _wrap_storage_errors(location):
        # Spark leaves non-ASCII characters unencoded in URIs, which Arrow rejects.
        filesystem, path = FileSystem.from_uri(quote(location, safe=string.punctuation))
        file = filesystem.open_input_file(path)
        raw_reader = _LandedFile(file, location)
    with file:
        yield zipfile.ZipFile(io.BufferedReader(raw_reader, BLOCK_BYTES))


def _open_first_member(archive: zipfile.ZipFile) -> IO[bytes]:
    if not archive.infolist():
        raise ValueError("the zip has no member")
    return archive.open(archive.infolist()[0])


def _record_blocks(text: IO[bytes]) -> Iterator[bytes]:
    """Split a CSV stream into blocks at unquoted line breaks, stripping each block's leading empty lines."""
    remainder, chunk = b"", True
    while chunk:
        chunk = text.read(max(BLOCK_BYTES, len(remainder)))
        data = remainder + (chunk or b"\n")
        end = _RECORDS.match(data).end()
        if block := data[:end].lstrip(b"\r\n"):
            yield block
        remainder = data[end:]
        if len(remainder) > (MAX_RECORD_BYTES if chunk else 0):
            raise ValueError("a quote is never closed")


def _parse(
    records: str, num_columns: int, positions: Mapping[str, int]
) -> Iterator[pa.RecordBatch]:
    """Parse the columns at `positions` from complete CSV records. Empty or missing fields become null."""
    padded_rows: list[str] = []

    def pad_short_row(row: InvalidRow) -> str:
        if row.actual_columns > num_columns:
            return "error"
        padded_rows.append(row.text + "," * (num_columns - row.actual_columns))
        return "skip"

    data = records.encode()
    selected_columns = list(map(str, positions.values()))
    table = read_csv(
        pa.BufferReader(data),
        ReadOptions(
            column_names=list(map(str, range(num_columns))),
            block_size=len(data) + 1,
            use_threads=False,
        ),
        ParseOptions(newlines_in_values=True, invalid_row_handler=pad_short_row),
        ConvertOptions(
            include_columns=selected_columns,
            column_types=dict.fromkeys(selected_columns, pa.string()),
            null_values=[""],
            strings_can_be_null=True,
        ),
    )
    yield from table.rename_columns(list(positions)).to_batches()
    if padded_rows:
        yield from _parse("\n".join(padded_rows), num_columns, positions)


def read_filing_csv(text: IO[bytes]) -> Iterator[pa.RecordBatch]:
    """Yield batches of the raw filing columns present in a Latin-1 CSV.

    Raises one of `ARCHIVE_READ_ERRORS` on the first error. Text after a closing quote is appended to
    the field, as in most CSV readers.
    """
    blocks = _record_blocks(text)
    first_block = next(blocks, b"\n")
    header_end = _RECORD.match(first_block).end()
    (header,) = csv.reader([first_block[:header_end].decode("iso-8859-1")])
    if missing := [name for name in REQUIRED_CSV_COLUMNS if name not in header]:
        raise ValueError(f"the header lacks {' and '.join(missing)}")
    positions = {
        column: header.index(name)
        for name, column in CSV_COLUMNS.items()
        if name in header
    }
    for block in filter(
        None, chain([first_block[header_end:].lstrip(b"\r\n")], blocks)
    ):
        yield from _parse(block.decode("iso-8859-1"), len(header), positions)


def _build_batch(
    size: int, cells: Mapping[str, pa.Array], **constants: object
) -> pa.RecordBatch:
    """Build an `UNPACKED_SCHEMA` batch of `size` rows. Columns not in `cells` or `constants` are null."""
    cells = {
        name: pa.repeat(value, size)
        for name, value in constants.items()
        if value is not None
    } | cells
    columns = [
        cells[field.name] if field.name in cells else pa.nulls(size, field.type)
        for field in UNPACKED_SCHEMA
    ]
    return pa.RecordBatch.from_arrays(columns, schema=UNPACKED_SCHEMA)


def _unpack(
    content: bytes | None, location: str | None, with_lines: bool, **source: object
) -> Iterator[pa.RecordBatch]:
    line_count = 0
    try:
        with _open_zip(content, location) as outer_zip:
            inner_zip = zipfile.ZipFile(io.BufferedReader(_InnerZip(outer_zip)))
            for batch in read_filing_csv(_open_first_member(inner_zip)):
                line_count += len(batch)
                if with_lines:
                    yield _build_batch(
                        len(batch),
                        dict(zip(batch.column_names, batch.columns)),
                        **source,
                    )
    except ARCHIVE_READ_ERRORS as error:
        yield _build_batch(
            1, {}, status="failed", reason=f"{type(error).__name__}: {error}", **source
        )
    else:
        yield _build_batch(1, {}, status="ok", line_count=line_count, **source)


def unpack_filings(
    batches: Iterable[pa.RecordBatch], with_lines: bool
) -> Iterator[pa.RecordBatch]:
    """Unpack batches of (archive_id, file_month, content, location) into `UNPACKED_SCHEMA` batches."""
    pending, num_rows, num_bytes = [], 0, 0
    for archive in chain.from_iterable(batch.to_pylist() for batch in batches):
        for output_batch in _unpack(with_lines=with_lines, **archive):
            pending.append(output_batch)
            num_rows = num_rows + len(output_batch)
            num_bytes = num_bytes + output_batch.get_total_buffer_size()
            if num_rows >= CHUNK_LINES or num_bytes >= BLOCK_BYTES:
                yield pa.concat_batches(pending)
                pending, num_rows, num_bytes = [], 0, 0
    if pending:
        yield pa.concat_batches(pending)


def unpack_text(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack a zipped Latin-1 text file, given as (content, location), into (line_no, raw_line) batches."""
    for file in chain.from_iterable(batch.to_pylist() for batch in batches):
        with _open_zip(**file) as archive:
            text = io.TextIOWrapper(_open_first_member(archive), encoding="iso-8859-1")
            lines = enumerate((line.removesuffix("\n") for line in text), start=1)
            while chunk := list(islice(lines, CHUNK_LINES)):
                line_numbers, raw_lines = zip(*chunk)
                yield pa.RecordBatch.from_pydict(
                    {"line_no": line_numbers, "raw_line": raw_lines}
                )
