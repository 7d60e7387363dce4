"""Column builders shared by the operators; all run as built-in Spark expressions."""
