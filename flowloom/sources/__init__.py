"""Readers and writers for captures, registry files, summary files, stored tables and the site."""
