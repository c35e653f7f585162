"""DataFrame transformations for each pipeline stage, independent of storage paths."""
