"""Column expressions for numbers, times and JSON. All of them run inside the JVM."""
