"""Column expressions. All but the JSON shape are built-in functions and run in the JVM."""
