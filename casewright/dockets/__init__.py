"""Court filings: text recognition, text export and per-docket bundling for review."""
