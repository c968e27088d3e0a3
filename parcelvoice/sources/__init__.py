"""Data sources and sinks: drop folders, archives, CSV exports, the lake and the warehouse."""
