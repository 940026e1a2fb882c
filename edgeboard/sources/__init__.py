"""Reading and writing tables: Parquet inputs, CSV files and versioned stores."""
