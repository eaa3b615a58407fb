"""Read the arrays of one large JSON object, such as a FeatureCollection, in parallel.

A task that starts in the middle of a file knows neither its nesting depth nor whether it is inside a string.
Each byte range is therefore summarized for both cases, and a prefix scan over the summaries resolves each range's
initial state (Ge, Li, Eilebrecht, Chandramouli and Kossmann, 2019). Each task then splits its range at the
*delimiters*, the brackets and commas of the top-level arrays, and reads past its end only to finish the last segment.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from geopadron.scaling.lineage import MeasuredDataFrame
from geopadron.sources.files import BYTES_PER_TASK, file_opener

BLOCK_BYTES = 1 << 20
MAX_SEGMENT_BYTES = 256 << 20

# Both nesting depths are packed into one integer: braces in the high 32 bits, square brackets in the low 32 bits.
_IN_OBJECT, _IN_LIST = 1 << 32, (1 << 32) + 1
_DEPTH_DELTAS = np.zeros(256, np.int64)
_DEPTH_DELTAS[list(b"{}[]")] = _IN_OBJECT, -_IN_OBJECT, 1, -1
_IS_STRUCTURAL_CHAR = np.isin(np.arange(256), list(b'{}[],"'))

_SEGMENT = pa.schema(
    {
        "file_path": pa.string(),
        "offset": pa.int64(),
        "opener": pa.string(),
        "text": pa.binary(),
        "closer": pa.string(),
    }
)


class ScanState(NamedTuple):
    """Parser state at a byte offset: whether it is inside a string, and its nesting depth."""

    quoted: bool = False
    depth: int = 0


def read_segments(
    listing: MeasuredDataFrame, folder: str, range_bytes: int
) -> DataFrame:
    """Return (file_path, offset, opener, text, closer) for each segment between delimiters in the listed files.

    ``opener`` and ``closer`` are the delimiters, or '' at either end of a file. Segments after ``[`` and ``,``
    are array items; the others make up the rest of the object. ``text`` is null if it exceeds ``MAX_SEGMENT_BYTES``.
    """
    spark = listing.frame.sparkSession
    open_file = file_opener(spark, folder)
    min_tasks = min(
        listing.rows + listing.metrics["size"] // range_bytes,
        spark.sparkContext.defaultParallelism,
    )
    num_tasks = max(
        math.ceil(listing.metrics["size"] / max(range_bytes, BYTES_PER_TASK)),
        min_tasks,
        1,
    )

    def summarize_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            summary = 0, 0, 0
            if row["start"] + range_bytes < row["size"]:
                with open_file(row["file_path"]) as file:
                    summary = summarize_range(
                        file, row["start"], row["start"] + range_bytes
                    )
            yield pa.RecordBatch.from_pylist(
                [row | dict(zip(("quotes", "if_outside", "if_quoted"), summary))]
            )

    def split_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start, *state in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            with open_file(path) as file:
                for block_segments in filter(
                    None, segments(file, start, start + range_bytes, ScanState(*state))
                ):
                    yield pa.record_batch(
                        [
                            [path] * len(block_segments),
                            *map(list, zip(*block_segments)),
                        ],
                        schema=_SEGMENT,
                    )

    starts_expr = (
        f"explode(sequence(0L, greatest(size - 1, 0), {range_bytes}L)) AS start"
    )
    ranges_df = listing.frame.selectExpr("file_path", "size", starts_expr).repartition(
        num_tasks, "file_path", "start"
    )
    summary_schema = "file_path string, size long, start long, quotes long, if_outside long, if_quoted long"
    # The prefix scan processes one row per range: about 65,000 rows for a 1 TB file.
    prefix_window = (
        Window.partitionBy("file_path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges_df.mapInArrow(summarize_ranges, summary_schema)
        .withColumn(
            "quoted", F.coalesce(F.sum("quotes").over(prefix_window), F.lit(0)) % 2 == 1
        )
        .withColumn(
            "depth",
            F.coalesce(
                F.sum(F.expr("if(quoted, if_quoted, if_outside)")).over(prefix_window),
                F.lit(0),
            ),
        )
        .select("file_path", "start", "quoted", "depth")
        .repartition(num_tasks, "file_path", "start")
        .mapInArrow(split_ranges, from_arrow_schema(_SEGMENT))
    )


def build_file_outlines(segments_df: DataFrame) -> DataFrame:
    """Return (file_path, outline): each file's JSON with top-level arrays reduced to their first and last byte offsets.

    The outline is null if it still exceeds ``MAX_SEGMENT_BYTES``, as can happen when a file is not a single object.
    """
    parts_df = segments_df.where("opener IN ('', ']')").selectExpr(
        "file_path",
        "offset",
        """concat(if(opener = '', '', (offset - 1) || ']'), string(text), closer,
                  if(closer = '[', (offset + length(text)) || ',', '')) AS part""",
    )
    outline_size = F.sum(
        F.coalesce(F.octet_length("part"), F.lit(MAX_SEGMENT_BYTES + 1))
    ).over(Window.partitionBy("file_path"))
    bounded_df = parts_df.withColumn(
        "entry", F.when(outline_size <= MAX_SEGMENT_BYTES, F.struct("offset", "part"))
    )
    outline_agg = F.expr(
        "if(count(entry) > 0, array_join(sort_array(collect_list(entry)).part, ''), NULL) AS outline"
    )
    return bounded_df.groupBy("file_path").agg(outline_agg)


def summarize_range(file: pa.NativeFile, start: int, stop: int) -> tuple[int, int, int]:
    """Return a range's quote parity and its depth deltas when starting outside and inside a string."""
    in_string = False
    delta_if_outside = 0
    delta_if_inside = 0
    for _, _, _, tokens in _scan_blocks(file, start, stop):
        string_mask, in_string = _in_string_mask(tokens, in_string)
        delta_if_outside += int(_DEPTH_DELTAS[tokens[~string_mask]].sum())
        delta_if_inside += int(_DEPTH_DELTAS[tokens[string_mask]].sum())
    return int(in_string), delta_if_outside, delta_if_inside


def segments(
    file: pa.NativeFile, start: int, stop: int, state: ScanState
) -> Iterator[list[tuple]]:
    """Yield a list of (offset, opener, text, closer) per block for segments whose opening delimiter is in the range."""
    (in_string, depth), open_segment, buffer = (
        state,
        None if start else (0, ""),
        bytearray(),
    )
    for offset, block, positions, tokens in _scan_blocks(file, start, file.size()):
        string_mask, in_string = _in_string_mask(tokens, in_string)
        deltas = _DEPTH_DELTAS[tokens] * ~string_mask
        depths = depth + np.cumsum(deltas)
        depth = depth + int(deltas.sum())
        opens_item = ((tokens == ord("[")) | (tokens == ord(","))) & (
            depths == _IN_LIST
        )
        block_segments, consumed = [], 0
        for pos in positions[
            ~string_mask & (opens_item | (tokens == ord("]")) & (depths == _IN_OBJECT))
        ].tolist():
            if open_segment:
                block_segments.append(
                    (
                        *open_segment,
                        bytes(buffer + block[consumed:pos]),
                        chr(block[pos]),
                    )
                )
            open_segment = (offset + pos + 1, chr(block[pos]))
            buffer = bytearray()
            consumed = pos + 1
            if offset + pos >= stop:
                open_segment = None
                break
        if open_segment and len(buffer) + len(block) - consumed > MAX_SEGMENT_BYTES:
            block_segments.append((*open_segment, None, ""))
            open_segment = None
        yield block_segments
        if open_segment:
            buffer += block[consumed:]
        elif offset + len(block) >= stop:
            return
    if open_segment:
        yield [(*open_segment, bytes(buffer), "")]


def _scan_blocks(
    file: pa.NativeFile, start: int, stop: int
) -> Iterator[tuple[int, bytes, np.ndarray, np.ndarray]]:
    """Yield (offset, bytes, token positions, tokens) per block. Tokens are brackets, commas and unescaped quotes."""
    is_escaped = _is_escaped(file, start)
    for offset in range(start, stop, BLOCK_BYTES):
        block = file.read_at(min(BLOCK_BYTES, stop - offset), offset)
        masked_block = (
            (b" " + block[1:] if is_escaped else block)
            .replace(b"\\\\", b"  ")
            .replace(b'\\"', b"  ")
        )
        data = np.frombuffer(masked_block, np.uint8)
        is_escaped = masked_block.endswith(b"\\")
        positions = np.flatnonzero(_IS_STRUCTURAL_CHAR[data])
        yield offset, block, positions, data[positions]


def _is_escaped(file: pa.NativeFile, offset: int, chunk_size: int = 256) -> bool:
    """Return whether an odd number of backslashes immediately precedes ``offset``."""
    for stop in range(offset, 0, -chunk_size):
        start = max(stop - chunk_size, 0)
        if stripped := file.read_at(stop - start, start).rstrip(b"\\"):
            return (offset - start - len(stripped)) % 2 == 1
    return offset % 2 == 1


def _in_string_mask(tokens: np.ndarray, in_string: bool) -> tuple[np.ndarray, bool]:
    """Return a mask of the tokens inside a string, and whether a string is still open after the last token."""
    mask = np.logical_xor.accumulate(np.append(in_string, tokens == ord('"')))
    return mask[1:], bool(mask[-1])
