"""Jobs that score, compare and blend prediction files from external models."""
