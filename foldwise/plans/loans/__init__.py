"""Jobs that prepare, score and decide loan applications."""
