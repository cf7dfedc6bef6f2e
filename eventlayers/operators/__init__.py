"""DataFrame transformations. Operators never write to a layer."""
