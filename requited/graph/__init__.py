"""Analyses of the like graph and the match graph, written as joins and aggregations."""
