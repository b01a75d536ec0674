"""Built-in queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory holds Parquet tables named ``<table>.parquet``: the raw ``invoice_lines``, the
delivered ``invoice_files``, the four warehouse tables and their four ``staged_`` counterparts. A
query reads only the tables it needs. If the raw lines or warehouse tables are missing, it falls
back to the clean lines or star schema that a job wrote to the directory.

Queries that also write results accept an ``output`` directory, which defaults to a new directory
under ``spark.checkpoint.dir``.
"""
