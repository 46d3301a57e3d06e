"""Jobs that aggregate child records into parent-level features, such as for fault tickets."""
