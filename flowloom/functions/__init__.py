"""Column expressions for names, IP addresses, traffic volumes, timestamps and file names."""
