"""DataFrame operators: conforming sources, key integrity, reports and the cube."""
