"""DataFrame-to-DataFrame building blocks: grid, exact neighbours, words."""
