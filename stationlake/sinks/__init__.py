"""Writers: Parquet datasets, the partitioned lake, catalog tables, views and JDBC tables."""
