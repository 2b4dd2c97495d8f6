"""Graph and clustering operators. They take DataFrames and never access user directories."""
