"""Compositions of operators into layers, jobs and named queries."""
