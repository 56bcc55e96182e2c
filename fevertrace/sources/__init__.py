"""I/O for source tables, file formats, folders and versioned tables."""
