"""Integrity checks and repairs for data left behind by earlier purges."""
