"""Transaction features, implemented as DataFrame transformations."""
