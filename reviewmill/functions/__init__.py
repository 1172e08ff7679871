"""Column expressions composed of Spark built-in functions and independent of session configuration."""
