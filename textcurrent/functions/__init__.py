"""Column -> Column building blocks. They work unchanged on batch and streaming frames."""
