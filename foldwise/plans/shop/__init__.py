"""Jobs that analyse retail chain transactions: repeat purchases, amounts and monthly volume."""
