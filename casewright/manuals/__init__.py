"""Parse editions of the coding and sentencing manuals into catalogues and search chunks.

Each manual is a single value in one row of ``source_files``, so an edition must fit in one task. Rows are
deduplicated before and after a shuffle by edition, and downstream windows and aggregations reuse this partitioning.
"""
