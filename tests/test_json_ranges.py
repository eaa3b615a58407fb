"""Compare byte-range reads with whole-file reads. Layers are synthetic, and some are intentionally malformed."""

import json
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from geopadron.plans.zones import locate_zone_features
from geopadron.sources.files import list_files
from geopadron.sources.geojson import read_zones
from geopadron.sources.json_ranges import (
    ScanState,
    read_segments,
    segments,
    summarize_range,
)
from tests.sheets import fill_folder
from tests.support import collect_sorted_rows
from tests.test_geojson import make_feature_collection, feature

EDGE_CASE_STRINGS = st.text('"\\[]{},: añ', max_size=8)
SCALARS = EDGE_CASE_STRINGS | st.integers() | st.none()
VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children) | st.dictionaries(EDGE_CASE_STRINGS, children),
    max_leaves=8,
)
DOCUMENTS = st.dictionaries(
    EDGE_CASE_STRINGS, VALUES | st.lists(VALUES, max_size=3), max_size=4
)


def split_into_segments(content, range_bytes):
    """Yield segments by reading each byte range independently, deriving its scan state from earlier range summaries."""
    file = pa.BufferReader(content)
    state = ScanState()
    for start in range(0, len(content), range_bytes):
        yield from chain.from_iterable(
            segments(file, start, start + range_bytes, state)
        )
        quote_parity, *depth_deltas = summarize_range(
            file, start, min(start + range_bytes, len(content))
        )
        state = ScanState(
            state.quoted != bool(quote_parity), state.depth + depth_deltas[state.quoted]
        )


@settings(deadline=None, max_examples=60, suppress_health_check=[HealthCheck.too_slow])
@given(DOCUMENTS, st.integers(1, 30), st.integers(1, 30))
def test_extracts_array_items_for_any_range_and_block_size(
    document, range_bytes, block_bytes
):
    content = json.dumps(document, ensure_ascii=False).encode()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("geopadron.sources.json_ranges.BLOCK_BYTES", block_bytes)
        actual_segments = list(split_into_segments(content, range_bytes))
    assert (
        b"".join(
            text + end_delimiter.encode()
            for _, _, text, end_delimiter in actual_segments
        )
        == content
    )
    assert all(
        content.startswith(text, offset) for offset, _, text, _ in actual_segments
    )
    items = [
        json.loads(text)
        for _, start_delimiter, text, _ in actual_segments
        if start_delimiter in ("[", ",") and text
    ]
    assert items == [
        item for value in document.values() if isinstance(value, list) for item in value
    ]


def test_handles_long_backslash_run_and_oversized_segment(monkeypatch):
    content = json.dumps({"a": ["\\" * 400 + '"],', 1]}).encode()
    assert list(split_into_segments(content, 7)) == list(
        split_into_segments(content, len(content))
    )
    monkeypatch.setattr("geopadron.sources.json_ranges.BLOCK_BYTES", 50)
    monkeypatch.setattr("geopadron.sources.json_ranges.MAX_SEGMENT_BYTES", 100)
    assert [text for _, _, text, _ in split_into_segments(content, 64)] == [
        b'{"a": ',
        None,
        b" 1",
        b"}",
    ]


def test_parallel_range_reads_match_whole_file_zones_and_rejections(
    spark, any_size, tmp_path
):
    features = [feature(f'{n} "],[ \\ }} ñ') for n in range(60)]
    collection_with_extras = {
        "bbox": [0, 0, 1, 1],
        "features": [*features, None, 7],
        "extra": features[:2],
        "type": "FeatureCollection",
    }
    two_feature_json = make_feature_collection(feature(), feature(geometry=None))
    files = {
        "long.geojson": b"\xef\xbb\xbf"
        + json.dumps(collection_with_extras, ensure_ascii=False).encode(),
        "metres.geojson": make_feature_collection(
            *features[:9], crs="urn:ogc:def:crs:EPSG::3857"
        ),
        "small.geojson": make_feature_collection(),
        "none.geojson": make_feature_collection().replace(
            b"[]", b"[" + b" " * 300 + b"]"
        ),
        "two.geojson": two_feature_json,
        "local.geojson": make_feature_collection(*features[:3], crs="LOCAL:1"),
        **{
            f"cut {truncated_bytes}.geojson": two_feature_json[:-truncated_bytes]
            for truncated_bytes in (1, 4, 60)
        },
        "doubled.geojson": two_feature_json * 2,
        "junk.geojson": two_feature_json + b"] junk",
        "lax.geojson": two_feature_json.replace(b'"', b"'"),
        "no comma.geojson": two_feature_json.replace(b"},\n  {", b"} {"),
        "comma too many.geojson": two_feature_json.replace(b"}\n ]", b"},]"),
        "broken inside.geojson": two_feature_json.replace(b"null", b"nul"),
        "list.geojson": json.dumps(features).encode(),
    }
    input_dir = fill_folder(tmp_path, files)
    expected = read_zones(spark, input_dir)
    actual = read_zones(spark, input_dir, range_bytes=101)
    assert (
        collect_sorted_rows(actual.zones) == collect_sorted_rows(expected.zones)
        and actual.zones.count() == 70
    )
    assert collect_sorted_rows(actual.rejected) == collect_sorted_rows(
        expected.rejected
    )
    assert actual.rejected.filter("feature_no IS NULL").count() == 11

    file_path = f"{input_dir}/long.geojson"
    partition_ids_df = read_segments(
        list_files(spark, file_path, ".geojson"), file_path, 101
    ).selectExpr("spark_partition_id()")
    assert (
        partition_ids_df.distinct().count() > spark.sparkContext.defaultParallelism / 2
    )


def test_locate_zone_features_returns_byte_range_of_each_feature(spark, data_dir):
    zone_files = pq.read_table(f"{data_dir}/zone_files.parquet").to_pylist()
    content_by_file = {row["file_id"]: row["geojson"].encode() for row in zone_files}
    features_by_file = {}
    for row in sorted(locate_zone_features(spark, data_dir).collect()):
        features = features_by_file.setdefault(row.file_id, [])
        assert row.feature_no == len(features)
        features.append(
            json.loads(content_by_file[row.file_id][row.first_byte :][: row.bytes])
        )
    assert len(features_by_file) > len(content_by_file) / 2
    assert features_by_file == {
        file_id: json.loads(content_by_file[file_id])["features"]
        for file_id in features_by_file
    }
