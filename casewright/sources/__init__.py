"""Data sources and sinks: named tables, files, versioned tables and run reports."""
