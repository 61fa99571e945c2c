"""Data cleaning: casting, content hashing, validation, derived measures and outlier removal."""
