"""Reading and writing data: tables, CSV text and files, snapshots, catalog, JDBC, REST."""
