"""Readers of landed tables and the versioned store for written tables."""
