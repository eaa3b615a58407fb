"""Tests that Python workers get files in small batches regardless of task size. File contents are synthetic."""

import pyarrow as pa
import pytest

from geopadron.sources import workbooks
from geopadron.sources.files import write_staged
from tests.support import collect_sorted_rows

FILES = 60
CONTENT = "binary(concat(id, repeat('x', 100000)))"
FEW_FILES_BYTES = 2 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(autouse=True)
def no_batch_size_in_the_session(spark):
    original_value = spark.conf.get(BATCH_SETTING, None)
    spark.conf.unset(BATCH_SETTING)
    yield
    if original_value is not None:
        spark.conf.set(BATCH_SETTING, original_value)


def test_write_staged_limits_arrow_batch_size(spark, tmp_path):
    def write(batches, stage):
        for batch_index, batch in enumerate(batches):
            manifest_entry = {
                "file_name": [str(batch_index)],
                "staged": [stage(lambda stream: None)],
            }
            yield pa.record_batch(
                {**manifest_entry, "files": [len(batch)], "held": [batch.nbytes]}
            )

    files_df = spark.range(FILES, numPartitions=1).selectExpr(CONTENT)
    batch_stats = write_staged(
        files_df,
        str(tmp_path),
        write,
        "file_name string, staged string, files long, held long",
    ).collect()
    assert sum(batch.files for batch in batch_stats) == FILES
    assert max(batch.held for batch in batch_stats) < FEW_FILES_BYTES
    assert spark.sparkContext.getLocalProperty(BATCH_SETTING) is None


def test_workbook_unpack_limits_arrow_batch_size(spark, monkeypatch):
    make_error_batch = workbooks._error_batch

    def report_batch_size(batches, **options):
        for batch in batches:
            for workbook_id in batch["workbook_id"].to_pylist():
                yield make_error_batch({"workbook_id": workbook_id}, str(batch.nbytes))

    monkeypatch.setattr(workbooks, "_unpack_files", report_batch_size)
    uploads_df = spark.range(FILES, numPartitions=1).selectExpr(
        "id AS workbook_id",
        "'a.xlsx' AS file_path",
        "localtimestamp() AS uploaded_at",
        f"{CONTENT} AS file_bytes",
    )
    batch_sizes = collect_sorted_rows(
        workbooks.Workbooks.unpack(uploads_df).files.selectExpr("bigint(reason)")
    )
    assert len(batch_sizes) == FILES
    assert max(batch_sizes)[0] < FEW_FILES_BYTES
