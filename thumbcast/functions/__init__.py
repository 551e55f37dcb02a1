"""Column expressions: Columns in, a Column out, evaluated inside the JVM."""
