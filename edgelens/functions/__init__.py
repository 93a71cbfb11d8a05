"""Column expressions used by the operators.

Every function here returns a ``Column`` built from Spark's native
functions, so the work stays inside whole-stage code generation.
"""
