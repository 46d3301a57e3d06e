"""DataFrame operators that return complete results even under heavy key skew."""
