"""NumPy kernels that operate on a single block of points or a bounded-size summary."""
