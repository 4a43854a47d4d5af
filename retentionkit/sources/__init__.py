"""Raw feed schemas, readers and table sinks."""
