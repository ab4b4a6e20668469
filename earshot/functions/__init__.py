"""Column expressions and small numpy helpers for scalars and vectors."""
