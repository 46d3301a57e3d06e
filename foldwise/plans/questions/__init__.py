"""Jobs that preprocess question pairs and detect duplicates."""
