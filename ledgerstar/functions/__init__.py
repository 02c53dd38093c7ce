"""Column expressions: cleaning, safe casts, dates and status mapping.

Everything here returns a native ``Column`` so it stays inside whole-stage
code generation; nothing is evaluated row by row in Python.
"""
