"""Column expressions and the array arithmetic that runs inside tasks."""
