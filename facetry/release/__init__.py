"""Building, storing and publishing a release: datasets, catalog and documents."""
