"""Row-level SQL expression builders.

Each function takes and returns Spark SQL strings for ``selectExpr``, ``where`` and ``expr``.
The expressions use only built-in Spark functions and are independent of the session time zone.
"""
