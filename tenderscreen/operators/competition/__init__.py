"""Competition analysis: repeated co-bidding, bid rotation, market shares, controls and models."""
