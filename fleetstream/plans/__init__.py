"""Named analyses over a folder of topic dumps and tables.

Each function takes ``(spark, root)``, where ``root`` holds one
``<table>.parquet`` per topic dump or game table, and returns a DataFrame.
"""
