"""Named jobs: each reads the landed tables from a data folder and returns a DataFrame.

A job function takes ``(spark, data_dir)``; ``data_dir`` holds the landed
transactions (``raw_txn.parquet``), the cardholder extract
(``cardholders.parquet``) and the merchant directory
(``merchant_directory.parquet``).
"""
