"""Load string-typed staging data into typed tables: cleaning, merging, tracking and validation."""
