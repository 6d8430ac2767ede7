"""Readers and writers: Parquet tables, delimited checklist text and raw uploads."""

from floranorm.sources.backbone import BACKBONE_COLUMNS, read_backbone, select_source
from floranorm.sources.delimited import read_checklist, read_exported_csv, write_checklist
from floranorm.sources.tables import read_table
from floranorm.sources.uploads import parse_uploads

__all__ = [
    "BACKBONE_COLUMNS",
    "parse_uploads",
    "read_backbone",
    "read_checklist",
    "read_exported_csv",
    "read_table",
    "select_source",
    "write_checklist",
]
