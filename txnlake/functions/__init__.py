"""Column expressions for timestamps, monetary amounts, JSON and CSV. All run in the JVM."""
