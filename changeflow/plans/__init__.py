"""End-to-end jobs: each reads the keyed logs in a folder and returns or writes a result.

Every job function takes `(spark, tables)`, `tables` being the folder that
holds the logs as `<name>.parquet`.
"""
