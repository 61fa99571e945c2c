"""I/O for source files, the landing zone, stored tables and change feeds."""
