"""cardwatch: a PySpark warehouse of daily card-operation extracts and its fraud report."""
