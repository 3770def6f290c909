"""Column expression helpers. Each takes columns and returns a column that is evaluated in the JVM."""
