"""DataFrame transformations that don't read files or depend on the directory layout."""
