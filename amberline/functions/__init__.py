"""Business rules and formulas as Spark SQL expressions, defined once and shared by all operators."""
