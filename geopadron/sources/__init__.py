"""Readers and writers for Parquet tables, XLSX workbooks and GeoJSON layers."""
