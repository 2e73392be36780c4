"""Column expressions. All of them run in the JVM and support both batch and streaming DataFrames."""
