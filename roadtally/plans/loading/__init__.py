"""Load raw files and deliveries into the four raw tables."""
