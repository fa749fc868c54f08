"""Commune boundary jobs: geometry, validation, adjacency and map layers."""
