"""Library tests. Generated datasets are read from the `TEST_DATA_DIR` directory."""
