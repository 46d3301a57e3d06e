"""Jobs for a bank's monthly customer panel, from data preparation to next-product recommendation."""
