"""Column expressions for strings, timestamps, JSON, XML, URIs and maps."""
