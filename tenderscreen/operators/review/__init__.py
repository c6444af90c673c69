"""Analyst-facing outputs: views, indicator tables, priorities, reports and case files.

Facts, indicators and evidence levels are kept in separate columns. There is no overall guilt
score. The only score is for prioritizing reviews, and it exposes all of its components.
"""
