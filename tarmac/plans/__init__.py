"""Flight-operations jobs.  Each public job takes ``(spark, tables_dir)``,
where ``tables_dir`` holds one Parquet table per name, and returns a lazy
DataFrame.  Beside each job sits the DuckDB SQL that states its result, used
by the tests as an independent check."""
