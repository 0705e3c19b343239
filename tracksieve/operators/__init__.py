"""DataFrame transformations and the fitted summary statistics they use."""
