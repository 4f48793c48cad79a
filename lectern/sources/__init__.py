"""Readers and writers: table folders, topic sinks, the document store, connectors."""
