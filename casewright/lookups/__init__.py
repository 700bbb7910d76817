"""Batch lookups that answer browse and open calls against the manuals.

Each function takes a DataFrame of calls (``call_id``, ``edition``, ``argument``, ``start_index``, ``max_rows``) and
the catalogues it needs, and returns one row or a numbered list of hits per call. Failed calls report a status rather
than raising. Catalogues are pre-aggregated to one row per lookup key, so calls resolve in a single many-to-one join.
"""
