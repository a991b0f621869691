"""DataFrame-to-DataFrame building blocks: nesting, features, ranking, search, quality, models."""
