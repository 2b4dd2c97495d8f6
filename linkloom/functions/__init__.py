"""Column expressions: parsing, formatting, hashing and nearest-centroid lookup."""
