"""Jobs that predict the sales of grocery products per outlet."""
