"""Named jobs over a folder of Parquet tables; each takes (spark, tables_dir)."""
