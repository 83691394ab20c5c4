"""Full and incremental loads of raw lines, series files and JSON records into typed tables."""
