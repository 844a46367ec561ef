"""I/O for input tables, job outputs, model artifacts and scratch space."""
