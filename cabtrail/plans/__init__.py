"""Compositions of operators into the preparation job and its reports."""
