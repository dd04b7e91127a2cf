"""mezze: restaurant search and rating prediction as Spark DataFrame jobs.

Subpackages:
  sources    readers and writers (parquet tables, JSON and CSV exports, the chunk index, the model store)
  functions  column expressions shared by many operators (text signals, price parsing, cleaning)
  operators  DataFrame -> DataFrame building blocks (features, filters, retrieval, model, logs)
  plans      whole jobs over a data folder, each a function of (spark, tables_dir)
  streaming  Structured Streaming forms of the request and log jobs
"""
