"""NumPy kernels. Each processes one bounded block of rows co-located by an operator's shuffle."""
