"""Studies built from the generic operators: codebooks and analyses."""
