"""Jobs that predict device owner demographics and app activity from phone and app logs."""
