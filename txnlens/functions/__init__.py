"""Column builders: pure, row-by-row expressions that work on batch and stream."""
