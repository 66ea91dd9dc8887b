"""Column expressions. All use built-in Spark functions and run in the JVM.

The largest ones take column names and are cached, because building them requires hundreds of JVM calls.
"""
