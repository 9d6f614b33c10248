"""Column expressions shared by the jobs; all of them stay inside Spark's code generation."""
