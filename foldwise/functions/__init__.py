"""Spark SQL expression builders shared by the operators. Each function takes and returns SQL strings."""
