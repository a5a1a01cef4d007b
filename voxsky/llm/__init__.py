"""Operators for preparing text corpora: cleaning, de-duplication, scoring, search and packing.

Nothing else in the library imports this package.
"""
