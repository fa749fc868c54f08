"""Cleaned, typed fact tables with one row per accident or person, used by downstream analyses."""
