"""Column expressions shared by the checks. They use only Spark built-ins, with no Python UDFs."""
