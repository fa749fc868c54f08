"""DataFrame operators shared across jobs: skewed joins, ordering, graph algorithms and spatial searches."""
