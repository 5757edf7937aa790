"""Norms and distance metrics for labelled embeddings."""

from millrace.plans.embeddings.measures import vector_measures

__all__ = ["vector_measures"]
