"""Approximate queries over raw flows, using bounded-size sketches with documented error bounds."""
