"""DataFrame-to-DataFrame transformations that don't read or write tables themselves."""
