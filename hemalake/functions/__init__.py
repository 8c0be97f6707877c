"""Column expressions that use only built-in Spark functions and are evaluated in the JVM."""
