"""Column expressions: time arithmetic, pair keys and the two payload formats."""
