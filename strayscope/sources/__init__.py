"""I/O for input tables, CSV files, stored results and shared scratch space."""
