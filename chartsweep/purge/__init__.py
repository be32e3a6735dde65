"""The document purge job and its pre- and post-processing steps."""
