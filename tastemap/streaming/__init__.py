"""Streaming jobs that update tables and models as ratings, items and requests arrive.

Each job takes a streaming DataFrame and a :class:`~tastemap.sources.store.Store`, which holds both
its tables and its checkpoint. When restarted on the same store, a job resumes without losing or
duplicating rows.
"""
