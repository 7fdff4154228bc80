"""Readers for raw inputs: topic records, snapshot responses, files and tables."""
