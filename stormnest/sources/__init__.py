"""Readers for the input tables and file listings."""
