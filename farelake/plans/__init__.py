"""DataFrame transformations for each warehouse layer."""
