"""Column expressions for strict JSON validation, typed JSON fields, integers, timestamps and curriculum rules."""
