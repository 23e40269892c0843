"""Column expressions. None of these functions trigger a shuffle or a Spark job."""
