"""Flowloom: measure traffic between institutions from sampled flow records with Spark."""

__version__ = "0.1.0"
