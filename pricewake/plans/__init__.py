"""Composed jobs: each named query reads an input folder and returns a DataFrame."""
