"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Its operators follow these conventions:

* Columns that an operator does not read pass through, unless it changes the grain of the table.
  An output column overwrites any input column with the same name.
* Null text is treated as empty, and an empty input produces an empty result with the usual schema.
* Each row is a separate document, even if its id is null or duplicated. Operators that compare or
  pack documents require integer ids and reject other types.
* Texts are processed whole. A task holds a few megabytes of text at a time, or one larger document.
* Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only reruns its tasks.
"""
