"""Parse irregular HTML in chunks, so no Python worker holds a whole document in memory."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, regexp_extract_all
from pyspark.sql.pandas.types import from_arrow_type

from schedule_audit.sources.markup import CHUNK_BOUNDARY, parse_grids

PIECE_LENGTH = 2**18

_CHUNKS_PER_BATCH = 1024
_SPILL_BYTES = 2**22
_TABLE_PARTS_TYPE = pa.list_(
    pa.struct(
        {
            "table_no": pa.int32(),
            "width": pa.float64(),
            "height": pa.int32(),
            "header": pa.string(),
            "first_row": pa.int32(),
            "rows": pa.list_(pa.string()),
        }
    )
)
_NO_TABLE_PART = (None, None, None, None, 0, None)


def split_into_chunks(html: Column) -> Column:
    """Split a document at the first `CHUNK_BOUNDARY` after every `PIECE_LENGTH` characters."""
    chunk_pattern = f"(?is).{{1,{PIECE_LENGTH}}}+(?:.*?{CHUNK_BOUNDARY}|.*+)"
    return regexp_extract_all(html, lit(chunk_pattern), 0)


def parse_table_parts(piece_no: str, piece: str, table_no: int | None) -> Column:
    """Return the rows that each chunk completes, as parts of one table or of all tables.

    Apply this directly after exploding `split_into_chunks`, while the chunks are still in order.
    A part has its table's `table_no`, `width`, `height` and `header`, and the `rows` starting at
    `first_row`. A table without cells yields one part with no rows, and a document without the
    table yields one part of nulls.
    """

    def parse_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        results, buffered_chars = [], 0
        for _, document_chunks in groupby(
            _index_chunks_by_document(batches), itemgetter(0)
        ):
            for parts in _parse_parts_by_chunk(
                map(itemgetter(1), document_chunks), table_no
            ):
                results.append(parts)
                buffered_chars += sum(
                    len(row) for *_, rows in parts for row in rows or ()
                )
                if buffered_chars >= PIECE_LENGTH or len(results) >= _CHUNKS_PER_BATCH:
                    yield pa.array(results, _TABLE_PARTS_TYPE)
                    results, buffered_chars = [], 0
        if results:
            yield pa.array(results, _TABLE_PARTS_TYPE)

    return arrow_udf(parse_batches, from_arrow_type(_TABLE_PARTS_TYPE))(piece_no, piece)


def _index_chunks_by_document(
    batches: Iterable[tuple[pa.Array, ...]],
) -> Iterator[tuple[int, str]]:
    document_idx = 0
    for chunk_indices, chunks in batches:
        for chunk_idx, chunk in zip(chunk_indices.to_pylist(), chunks, strict=True):
            document_idx += not chunk_idx
            yield document_idx, chunk.as_py() or ""


def _parse_parts_by_chunk(
    chunks: Iterable[str], table_no: int | None
) -> Iterator[list[tuple]]:
    """Yield the table parts for each chunk of a document.

    A table's size is unknown until it ends, so rows are buffered; large documents spill to disk.
    """
    grids, chunk_count = {}, 0
    with SpooledTemporaryFile(_SPILL_BYTES) as spill_file:
        for chunk_grids in parse_grids(chunks):
            grids.update(
                (grid.number, grid)
                for grid in chunk_grids
                if table_no in (None, grid.number)
            )
            chunk_parts = [(grid.number, *grid.take_rows()) for grid in chunk_grids]
            pickle.dump([part for part in chunk_parts if part[0] in grids], spill_file)
            chunk_count += 1
        spill_file.seek(0)
        empty_parts = [
            (grid_no, 0.0, 0, None, 0, [])
            for grid_no, grid in grids.items()
            if not grid.width
        ]
        parts = empty_parts if grids else [_NO_TABLE_PART]
        for _ in range(chunk_count):
            for grid_no, first_row, rows in pickle.load(spill_file):
                if rows and (grid := grids[grid_no]).width:
                    parts.append(
                        (
                            grid_no,
                            float(grid.width),
                            grid.height,
                            grid.header,
                            first_row,
                            rows,
                        )
                    )
            yield parts
            parts = []
