"""Named jobs over the shop's tables. Each takes ``(spark, root)``, where ``root``
is the folder holding one Parquet dataset per table, and returns a DataFrame."""
