"""Entry points. Each takes a session and the folder of a registry delivery, and returns a table.

Jobs that start from the cohort also accept, as ``data_dir``, the output folder of ``cohort_build`` or
``run_study``, and then skip the pass over the extracts.

A job with an ``output_dir`` also stores its result there, with reports and notes; without one it
uses a fresh folder in the session's shared scratch space. Beside each module, ``<module>_sql``
states the same results in DuckDB's SQL, as an independent definition that the tests compare with.
"""
