"""Jobs that clean flat sales data and predict sale prices."""
