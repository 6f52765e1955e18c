"""Column expressions: parsing, number reading, IPv4 arithmetic and geo decoding.

All are built from ``pyspark.sql.functions`` so that they stay inside whole-stage
code generation; none is a Python UDF.
"""
