"""The jobs, one module per kind of landing file."""
