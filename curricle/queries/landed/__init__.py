"""SQL-only base queries that expose each feed's valid rows and nested arrays to the other statements."""
