"""Typed table readers and raw-feed parsing."""
