"""DataFrame transformations that build the star schema and its marts."""
