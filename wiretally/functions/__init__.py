"""Column expressions for parsing and classifying the string fields of sensor logs."""
