"""Readers for exports, reviewed logs and plans, and the output sinks."""
