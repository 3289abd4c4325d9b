"""Readers for raw tables and landed files."""
