"""Readers for registry extracts and writers for tables, exports and reports."""
