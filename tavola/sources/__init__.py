"""Table schemas, schema-checked reads and replace-safe writes."""
