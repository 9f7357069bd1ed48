"""Training data preparation for language models: filtering, deduplication, scoring, mixing and packing.

DataFrame operators read only their documented input columns and return only their own output columns, so extra input
columns never cause name collisions. Per-text operators are column functions whose result can be given any alias.
"""
