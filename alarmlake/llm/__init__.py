"""Operators that prepare text for language-model training: labels, filters, duplicates, formats.

Each module holds one operator with its own interface; ``queries`` applies them to whole tables.
"""
