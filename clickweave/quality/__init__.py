"""Freshness checks, data tests and audits for the raw export and its downstream tables."""
