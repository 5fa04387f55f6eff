"""The I/O layer: readers and writers for file formats and stored tables."""
