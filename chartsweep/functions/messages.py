"""Purge log message templates, usable with both ``format_message`` and Python's ``%`` operator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, format_string, lit

# Message formats. Log monitors match on them, so the odd spacing is deliberate.
RANGE_TOTAL_TEMPLATE = "Total number of documents in range (%s - %s) to delete:   %s "
LIST_TOTAL_TEMPLATE = "Total number of documents to delete:   %s "
PROGRESS_TEMPLATE = "CLEANED %s out of %s document(s) StartTime= %s"
TABLE_DONE_TEMPLATE = "Table %s is done: %s row(s) removed"
TABLE_PROGRESS_TEMPLATE = "Table %s has keys pending: %s row(s) removed so far"
COMPLETION_TEMPLATE = "CLEANED %s out of %s document(s) "
FAILURE_TEMPLATE = "Error deleting MinDocID = %s - MaxDocID = %s.  Error message - %s"
UNKNOWN_SCRIPT_TEMPLATE = "Script value %s is not in configuration"
NULL_TEXT = "(null)"


def format_message(template: str, *values: Column) -> Column:
    """Fill each ``%s`` in ``template`` from a column of any type, rendering null as ``(null)``."""
    string_values = (coalesce(value.cast("string"), lit(NULL_TEXT)) for value in values)
    return format_string(template, *string_values)


def render_message(template: str, *values: object) -> str:
    """Fill ``template`` from Python values, rendering ``None`` as ``(null)``."""
    return template % tuple(NULL_TEXT if value is None else value for value in values)
