"""DataFrame-to-DataFrame operators: dedupe, keys, star build, slice filter, reports, checks."""
