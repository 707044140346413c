"""Column expressions that use only Spark built-in functions and are evaluated in the JVM."""
