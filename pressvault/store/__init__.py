"""The page store and the atomic Parquet table updates it is built on."""
