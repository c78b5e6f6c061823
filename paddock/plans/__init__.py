"""Jobs composed from the operators: processed and presentation layers, reports, analyses."""
