"""DataFrame-to-DataFrame transformations. None reads from an input path, so they can be composed freely."""
