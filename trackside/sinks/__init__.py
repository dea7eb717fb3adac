"""Writers for CSV and Parquet tables, databases and JSON receivers."""
