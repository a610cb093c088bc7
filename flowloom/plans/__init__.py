"""Batch jobs that load captures and deliveries into a warehouse and publish the matrix."""
