"""Read-only data quality audits of source data.

Unless documented otherwise, audits cover all raw rows, including invalid rows and duplicates.
"""
