"""Column expressions for titles, ids, numbers and scores. All of them run inside the JVM."""
