"""Structured Streaming jobs that incrementally update tables from incoming extract files.

Each call processes the files added to ``<inbox>/<extract>/`` since the previous run and returns the
stored result, so it can be run from a scheduler. Checkpoints and state are stored in the output directory:
after a crash, the next run resumes from the last checkpoint and counts every row exactly once.

Registry rows can arrive months late and must still be counted, so these jobs set no watermark. Their
state is kept in RocksDB, off the executor heap.
"""
