"""Schemas, table readers, catalog operations and sinks."""
