"""Explicit schemas and readers for the event export and related input tables."""
