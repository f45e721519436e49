"""Row-level expressions. All are built-in Spark expressions; none runs Python per row."""
