"""Machine learning jobs. Jobs that take a cutoff train only on data from before it."""
