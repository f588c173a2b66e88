"""Data sources and sinks: CSV directories, topics, the archive and result tables."""
