"""Build search indexes over the manuals and query them with keyword, vector or hybrid search."""
