"""Column expressions shared by all jobs. Every function maps columns to a column."""

from pyspark.sql import Column

ColumnOrName = Column | str
