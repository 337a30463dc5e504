"""Generic DataFrame transforms with no school-specific logic; rules and column names are parameters."""
