"""Column expressions for names, CSV text, cells, times and messages. All run in the JVM."""
