"""Price reductions relative to the start price, and price outlier detection."""
