"""Column expressions. All use built-in Spark functions and support code generation."""
