"""Reading, parsing, publishing and materialising tables."""
