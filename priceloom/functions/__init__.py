"""Native column expressions: each function takes columns and returns a column evaluated in the JVM."""
