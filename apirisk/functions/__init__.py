"""Column expressions: request features, risk rules and UUID helpers.

Everything here returns a ``Column`` built from built-in functions, so it
stays inside whole-stage code generation.
"""
