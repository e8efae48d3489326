"""Ready-to-run jobs over a folder of Parquet tables.

Every job is a function ``(spark, root) -> DataFrame`` where ``root`` is a
folder holding one ``<table>.parquet`` per table. Jobs that publish data
write under the session's shared checkpoint folder and return what they
read back. Several jobs come with a DuckDB query of the same result
(``*_SQL`` constants) over views named after the tables.
"""
