"""Readers: table folders, the CSV landing area, constituent pages, provider calls."""
