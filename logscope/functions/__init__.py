"""Column expressions specific to the log format. All of them run inside the JVM."""
