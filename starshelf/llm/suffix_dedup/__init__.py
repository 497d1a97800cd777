"""Exact substring deduplication using a distributed merge sort of the corpus's suffixes.

``job`` contains the Spark operators, ``suffixes`` selects and compares suffixes, and ``merge`` merges sorted runs.
"""
