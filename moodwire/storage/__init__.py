"""Storage for job results: overwritten outputs, incrementally updated tables and scratch space."""
