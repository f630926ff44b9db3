"""Raw marketplace sources: declared schemas, readers and writers."""
