"""Pipeline stages that persist the study's outputs.

Each stage takes a ``Store`` and its input, writes its table and the associated exports, reports and
notes, and returns the stored DataFrame. Individual jobs and the full study are built from the same stages.
"""
