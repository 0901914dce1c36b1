"""Demand analysis: daily sales patterns, demand drivers and forecasting."""
