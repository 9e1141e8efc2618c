"""Operators that turn a text corpus into training data for language models.

All operators follow these conventions and document any additional behaviour:

* Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD. Texts are
  always processed in full, regardless of length.
* An operator that adds columns returns exactly one row per input row, preserving duplicates and
  null ids. Existing columns pass through unless an output column of the same name overwrites them.
* An empty input produces an empty result with the usual schema.
* Intermediate results are checkpointed to ``spark.checkpoint.dir``, so losing an executor only
  requires rerunning its tasks.
"""
