"""Column-level helpers: safe arithmetic, parsing, ranks and the normal CDF."""
