"""Approximate statistics from bounded-size sketches and samples."""
