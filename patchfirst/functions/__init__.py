"""Column expressions made of built-in functions only, so that they run inside the JVM."""
