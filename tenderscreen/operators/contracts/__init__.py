"""Analysis of signed contracts: registry audit, listings, execution and payment flows."""
