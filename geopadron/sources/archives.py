"""Restore archived uploads to a folder so that file-based jobs can reprocess them.

Files are named by id, since the same path may have been uploaded many times. The accompanying
log maps each stored file name to its original path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopadron.session import new_temp_path
from geopadron.sources import geojson, workbooks
from geopadron.sources.files import write_files


@dataclass(frozen=True)
class RestoredFolder:
    """A folder of restored files and their metadata table, keyed by the file name in ``stored_as``."""

    path: str
    log: DataFrame


def restore_workbooks(archive: DataFrame, folder: str | None = None) -> RestoredFolder:
    """Write a table of (workbook_id, file_path, uploaded_at, file_bytes) as XLSX files, by default in a new folder."""
    return _restore_files(
        archive, folder, "workbook_id", "file_bytes", workbooks.SUFFIX
    )


def restore_zone_files(archive: DataFrame, folder: str | None = None) -> RestoredFolder:
    """Write a table of (file_id, file_path, geojson) as GeoJSON files, by default in a new folder."""
    return _restore_files(archive, folder, "file_id", "geojson", geojson.SUFFIX)


def _restore_files(
    archive: DataFrame, folder: str | None, id_col: str, content_col: str, suffix: str
) -> RestoredFolder:
    folder = folder or new_temp_path(archive.sparkSession, "restored")
    files = archive.withColumn(
        "stored_as", F.concat(F.col(id_col).cast("string"), F.lit(suffix))
    )
    write_files(
        files.selectExpr("stored_as AS name", f"{content_col} AS content"), folder
    )
    return RestoredFolder(folder, files.drop(content_col))
