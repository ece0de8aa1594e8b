"""The flight jobs. Every public job is a function of (spark, folder) that reads
the raw tables ``<folder>/<table>.parquet`` and returns a DataFrame.

Modules: ``cleaning`` (clean and impute), ``features`` (airport, airline, date
features and the feature table), ``profiling`` (data-quality statistics),
``evaluation`` (metrics of stored scores), ``sampling`` (split and resample),
``modeling`` (train, score, save) and ``diagnostics`` (split and leakage checks).
Where DuckDB can state the exact result, the job's module also holds the
equivalent SQL as a constant named after what it computes.
"""
