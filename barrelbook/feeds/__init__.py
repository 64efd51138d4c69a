"""Parse raw exchange feeds into typed rows."""
