"""Graph analyses of artist collaborations and ambiguous artist name lookups."""
