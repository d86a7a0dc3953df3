"""Readers for the input tables, landed JSON responses, seed CSV files and web pages."""
