"""Column expressions. All of them run inside the JVM and tolerate malformed input."""
