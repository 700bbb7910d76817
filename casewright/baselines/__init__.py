"""Batch inference baselines: single-pass RAG, tool-calling agents, the review agent, and trained models.

Models are plugins (see ``operators.plugins``). The stubs in ``stand_ins`` are rule-based and need no external service,
so every job can be run without one. They demonstrate the plugin interfaces and are not meant to be accurate.
"""
