"""Table definitions and the Parquet and JDBC warehouses that store them."""
