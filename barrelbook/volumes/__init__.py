"""Traded volume aggregations by delivery month, contract, route and time."""
