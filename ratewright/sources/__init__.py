"""I/O for reading source data, writing outputs and materializing intermediate tables."""
