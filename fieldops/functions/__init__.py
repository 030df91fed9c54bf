"""Column expressions shared by the measures (all built-in, JVM-side)."""
