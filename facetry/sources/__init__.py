"""I/O for source files, datasets, versioned tables and scratch space."""
