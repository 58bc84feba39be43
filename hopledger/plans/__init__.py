"""Batch reports as DataFrame transformations. ``jobs`` runs them against a data directory."""
