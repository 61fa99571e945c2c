"""Table definitions and load jobs for the landing, bronze, silver and gold layers."""
