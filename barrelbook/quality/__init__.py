"""Data quality checks for issues that loads and reports would otherwise silently ignore."""
