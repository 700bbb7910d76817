"""Preparing cases for evaluation, scoring predictions against them, and comparing baselines."""
