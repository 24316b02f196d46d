"""DataFrame-to-DataFrame operators: cleaning, integrity checks, ranking and text stages."""
