"""DataFrame transformations for usage events."""
