"""Jobs that analyse rental listings and predict their interest level."""
