"""Accident trends by time and area: totals, time series, periodic patterns and rankings."""
