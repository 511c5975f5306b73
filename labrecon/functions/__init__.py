"""Column expressions used by the billing plans. All are native Spark expressions."""
