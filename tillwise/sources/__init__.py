"""I/O for input tables, delivery files, result stores and scratch space."""
