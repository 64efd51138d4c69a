"""Prompt-month series, outright prices, forward curves, spreads and trade valuation."""
