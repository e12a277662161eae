"""Whole jobs over a folder holding one survey round's tables."""
