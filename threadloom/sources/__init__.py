"""Scans, sources and sinks: forum tables, message topics and text outputs."""
