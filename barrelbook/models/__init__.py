"""Fitted curves, indices, segments and forecasts. Only aggregates and parameters are collected."""
