"""Writers: warehouse tables (catalog or JDBC), keyed tables and write-once batch folders."""
