"""Column expressions for parsing raw lines and for hashing vertices and edges."""
