"""Spatial analyses based on accident coordinates rather than the declared commune."""
