"""Column expressions built on native Spark functions, with small pandas UDFs where Spark has no equivalent."""
