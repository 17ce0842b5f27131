"""Readers with fixed schemas, and the ordered key-value text writer."""
