"""Bid log analysis: price paths, bid timing, and coordination between bidders.

An auction is a group of bids with the same ``keys``. The default key is the procurement; callers
can add further columns, such as a lot.
"""
