"""Column expressions. All use Spark built-ins, so rows are never serialized to Python workers."""
