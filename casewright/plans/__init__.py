"""Query plan utilities: truncating lineage and detecting patterns that do not scale."""
