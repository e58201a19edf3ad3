"""Column expressions that run entirely in the JVM, independent of the session time zone and ANSI mode.

String parsers take a column name or SQL expression and are themselves built as SQL strings.
This needs one JVM call instead of hundreds, which would dominate the runtime of small runs on wide tables.
"""
