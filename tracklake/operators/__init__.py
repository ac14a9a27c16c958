"""Domain-agnostic DataFrame operators. All remain parallel under heavy key skew."""
