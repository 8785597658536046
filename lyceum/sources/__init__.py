"""Readers for the raw school extracts, with declared schemas."""

from lyceum.sources.school import SCHEMAS, SchoolSources, read_journal, read_table

__all__ = ["SCHEMAS", "SchoolSources", "read_journal", "read_table"]
