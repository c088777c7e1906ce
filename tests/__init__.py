"""Library tests, run against the sample tables under TEST_DATA_DIR and small synthetic tables."""
