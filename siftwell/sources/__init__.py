"""The persisted index and the reader for free-form JSON uploads."""
