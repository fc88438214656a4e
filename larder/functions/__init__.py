"""Column expressions and the distributed id numbering that the operators share."""
