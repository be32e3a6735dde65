"""Data I/O: declared schemas, table versions, text files and scratch space."""
