"""Incremental landing of exports that arrive in a folder over time."""
