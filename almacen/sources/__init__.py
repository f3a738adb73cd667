"""Readers of landed data: raw record tables and landing folders."""
