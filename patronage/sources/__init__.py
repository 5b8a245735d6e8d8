"""Typed table loading, stream sources and the folders where published tables live."""
