"""Table schemas and loading."""
