"""Column expressions.

Every function takes column names or SQL expressions as strings and returns a native Spark column,
so evaluation stays in the JVM.
"""
