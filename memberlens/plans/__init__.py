"""Jobs: read the sources, run the operators and store or return the result."""
