"""Declarative cascade deletes: which dependent rows are deleted along with a root row."""
