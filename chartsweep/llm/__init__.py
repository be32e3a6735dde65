"""Operators that turn a raw text corpus into training data for language models.

Document operators read the columns ``doc_id`` and ``text``. Unless documented otherwise:

* Null text is treated as empty, and text is never truncated, regardless of length.
* Ids may be null or duplicated. Wherever the smallest id is selected, nulls sort last.
* Reports have one row per input row, and duplicate rows get identical results.
* All other columns are ignored, regardless of name. Reports omit them, and functions
  that return documents pass them through unchanged.
* Empty input produces an empty result with the usual schema.
"""
