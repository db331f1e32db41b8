"""Writers for CSV reports and stored Parquet tables."""
