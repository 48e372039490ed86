"""Column-expression builders shared by the operators; all are native Spark expressions."""
