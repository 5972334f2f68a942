"""Jobs and queries: the operators composed into end-to-end computations.

``jobs`` holds path-to-path batch jobs (read text, compute, write text). ``queries`` holds the
same computations as functions of ``(spark, folder)`` over Parquet tables named after their
content, returning DataFrames.
"""
