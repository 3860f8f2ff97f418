"""Jobs that write tables: table store, merge, archive load and staging."""
