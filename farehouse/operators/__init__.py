"""Generic DataFrame operators with no trip-specific logic.

All are designed for skewed input, where one key or one duplicated row may be a third of the data:
rows are pre-aggregated within each task before they are shuffled by key.
"""
