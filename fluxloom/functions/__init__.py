"""Column expressions for flux values, UTC timestamps and strict text parsing. All run natively in the JVM."""
