"""Reusable ``DataFrame -> DataFrame`` transformations with no study-specific logic or file paths."""
