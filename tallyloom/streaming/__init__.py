"""Incremental jobs over arriving rows that survive stops and restarts."""
