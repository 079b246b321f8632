"""Split CSV files of any size into self-contained chunks, each with the header and complete records.

Record boundaries follow a single quoting rule: a quote at the start of a field opens a quoted field only if the next
unescaped (not doubled) quote is followed by a comma or the end of a line. Any other quote is a literal, so a stray
or unclosed quote affects only its own record. The chunks parse to the same records as the whole file, regardless of
where it is split.

Only metadata about each split of a large file is shuffled, never its contents.
"""

import functools
import io
import itertools
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from wishlens.sources.text_files import (
    TextFolder,
    partition_by_size,
    attach_text_column,
)

SPLIT_BYTES = 8 * 2**20

# These patterns behave identically in the Java and Python regex engines.
_END = r"(?![\s\S])"
_IN_QUOTES = r'"(?:[^"]++|"")*+'
_CLOSING = rf'"(?=,|\r?\n|{_END})'
FIELD = rf"(?>{_IN_QUOTES}{_CLOSING}|(?:[^,\r\n]++|\r(?!\n))*+)"
RECORD = rf"(?!\r?\n|{_END}){FIELD}(?:,{FIELD})*+"

_RECORD = re.compile(RECORD.encode())
_QUOTED_FIELD = re.compile(
    rf"(?<![^,\n]){_IN_QUOTES}(?:{_CLOSING}|(?P<open>{_END}))".encode()
)
_REST_OF_RECORD = re.compile(rb"(?:" + _QUOTED_FIELD.pattern + rb"|[^,\n]++|,)*+\n")
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode()

_RANGE_SCHEMA = pa.schema(
    {"file_name": pa.string(), "start": pa.int64(), "size": pa.int64()}
)
_PIECE_SCHEMA = _RANGE_SCHEMA.append(pa.field("header", pa.binary()))
_SPLIT_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "closes": pa.bool_(),
        "open_if_outside": pa.bool_(),
        "open_if_inside": pa.bool_(),
        "next_record_if_inside": pa.int64(),
    }
)


def read_pieces(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the files in a directory or glob as (file_name, start, text) chunks. ``start`` is the byte offset."""
    folder = TextFolder(spark, path)
    unsplit_files, splits = [], []
    for file_name, size in folder.sizes().items():
        offsets = range(0, size, split_bytes)
        ranges = [
            {
                "file_name": file_name,
                "start": start,
                "size": min(split_bytes, size - start),
            }
            for start in offsets
        ]
        (unsplit_files if len(ranges) == 1 else splits).extend(ranges)

    chunks = pa.Table.from_pylist(unsplit_files, _PIECE_SCHEMA)
    if splits:
        quote_states_df = partition_by_size(
            spark, pa.Table.from_pylist(splits, _RANGE_SCHEMA)
        ).mapInArrow(
            functools.partial(_scan_splits, folder=folder),
            from_arrow_schema(_SPLIT_SCHEMA),
        )
        by_file = quote_states_df.groupBy("file_name")
        aligned_df = by_file.applyInArrow(
            lambda file_splits: _align_to_record_boundaries(file_splits, folder),
            from_arrow_schema(_PIECE_SCHEMA),
        )
        # Safe to collect: one small metadata row per split, like the splits Spark plans for any file scan.
        chunks = pa.concat_tables([chunks, aligned_df.toArrow().cast(_PIECE_SCHEMA)])
    schema = "file_name string, start bigint, text binary"
    chunks_df = partition_by_size(spark, chunks).mapInArrow(
        functools.partial(_read_splits, folder=folder), schema
    )
    return chunks_df.selectExpr("file_name", "start", "string(text) AS text")


def _scan_splits(
    batches: Iterator[pa.RecordBatch], folder: TextFolder
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [_scan_quote_state(folder, **split) for split in batch.to_pylist()],
            _SPLIT_SCHEMA,
        )


def _scan_quote_state(
    folder: TextFolder, file_name: str, start: int, size: int
) -> dict:
    """Compute the quote state after the lines that begin in a split, starting both outside and inside quotes.

    ``closes`` indicates whether the first unescaped quote can close a field, and is null if there is no such quote.
    """
    with io.BufferedReader(folder.open(file_name)) as file:
        start, stop = _find_next_line_start(file, start), _find_next_line_start(
            file, start + size
        )
    text = _text(folder, file_name, start, stop)
    quote_prefixed_text = b'"' + text
    field_match = _QUOTED_FIELD.match(quote_prefixed_text)
    record_match = _REST_OF_RECORD.match(quote_prefixed_text)
    return {
        "file_name": file_name,
        "start": start,
        "stop": stop,
        "closes": (
            None
            if field_match and field_match["open"] is not None
            else bool(field_match)
        ),
        "open_if_outside": _has_unclosed_quote(text),
        "open_if_inside": _has_unclosed_quote(quote_prefixed_text),
        "next_record_if_inside": record_match and start + record_match.end() - 1,
    }


def _align_to_record_boundaries(splits: pa.Table, folder: TextFolder) -> pa.Table:
    """Align one file's splits to record boundaries and attach the header to subsequent chunks."""
    sorted_splits = splits.sort_by(
        [("start", "ascending"), ("stop", "ascending")]
    ).to_pylist()
    closed_later = False
    for split in reversed(sorted_splits):
        split["closed_later"] = closed_later
        closed_later = closed_later if split["closes"] is None else split["closes"]

    boundaries = {sorted_splits[-1]["stop"]}
    in_quotes = False
    for split in sorted_splits:
        boundaries.add(split["next_record_if_inside"] if in_quotes else split["start"])
        in_quotes = (
            split["open_if_inside" if in_quotes else "open_if_outside"]
            and split["closed_later"]
        )

    file_name = sorted_splits[0]["file_name"]
    header = None
    chunks = []
    for start, stop in itertools.pairwise(sorted(boundaries - {None})):
        chunks.append(
            {
                "file_name": file_name,
                "start": start,
                "size": stop - start,
                "header": header,
            }
        )
        if header is None and (
            first_record := _RECORD.search(_text(folder, file_name, start, stop))
        ):
            header = first_record[0] + b"\r\n"
    return pa.Table.from_pylist(chunks, _PIECE_SCHEMA)


def _read_splits(
    batches: Iterator[pa.RecordBatch], folder: TextFolder
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = zip(*batch.to_pydict().values())
        texts = (
            (header or b"") + _text(folder, name, start, start + size)
            for name, start, size, header in chunks
        )
        yield from attach_text_column(
            batch.select(["file_name", "start"]), "text", texts
        )


def _text(folder: TextFolder, file_name: str, start: int, stop: int) -> bytes:
    text = folder.read(file_name, start, stop)
    return text if start else text.removeprefix(_BYTE_ORDER_MARK)


def _find_next_line_start(file: io.BufferedReader, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the end of the file if there is none."""
    if offset == 0:
        return 0
    file.seek(offset - 1)
    return offset - 1 + len(file.readline())


def _has_unclosed_quote(text: bytes) -> bool:
    return any(match["open"] is not None for match in _QUOTED_FIELD.finditer(text))
