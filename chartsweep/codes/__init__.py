"""Maintain the effective-dated diagnosis code set and validate claims against it."""
