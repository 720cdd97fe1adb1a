"""Jobs that maintain the symbol dictionary and symbol index."""
