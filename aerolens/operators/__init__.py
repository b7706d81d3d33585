"""DataFrame -> DataFrame operators. Check SQL (DuckDB dialect) sits beside the operator it checks."""
