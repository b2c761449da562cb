"""DataFrame transformations for cleaning, validating and analysing arrival records."""
