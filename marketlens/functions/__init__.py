"""Column expressions. They run inside the JVM, start no job and work on streams as well as on tables."""
