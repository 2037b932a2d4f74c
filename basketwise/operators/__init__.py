"""DataFrame transformations: cleaning, marts, splits, features, scoring and metrics."""
