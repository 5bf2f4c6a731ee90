"""Column expressions, and the NumPy routines that tasks apply to bounded blocks of rows."""
