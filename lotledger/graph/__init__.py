"""Graph algorithms over managers, lots and texts that avoid all-pairs comparisons."""
