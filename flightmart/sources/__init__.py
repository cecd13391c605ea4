"""Reading the source tables and writing results."""
