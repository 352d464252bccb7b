"""Column functions: key normalization, blank handling, coordinates, JSON text."""
