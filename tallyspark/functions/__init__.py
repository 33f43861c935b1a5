"""Column-level helpers used inside the operators and jobs.

Everything here returns a Spark ``Column`` built from built-in functions, so
it stays inside whole-stage code generation; nothing calls back into Python.
"""
