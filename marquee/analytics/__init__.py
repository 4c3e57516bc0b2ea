"""Analyses of the listing history and the film catalogue."""
