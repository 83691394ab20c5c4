"""Series and population reports: best years, summary statistics and joins of the two datasets."""
