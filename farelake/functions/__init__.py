"""Column expressions for text, typed parsing, wall-clock time and geographic coordinates."""
