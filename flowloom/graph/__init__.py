"""Graph algorithms for the traffic between institutions.

Each algorithm takes an edge DataFrame with `src`, `dst` and optionally `weight`, free of self-loops
and duplicates, and returns one row per `vertex`. Edges are scanned repeatedly, so materialize them
first. No algorithm collects a hub's neighbours in a single task, and all run until convergence.
"""
