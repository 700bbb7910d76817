"""Build labelled coding cases from hospital extracts."""
