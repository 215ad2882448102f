"""Source tables: declared schemas, checked readers and the named-table store."""
