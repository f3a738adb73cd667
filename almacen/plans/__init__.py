"""Compositions of operators into the layers and refresh sequences."""
