"""Review analytics on Spark DataFrames.

Cleans exports of businesses, users and reviews, loads them into a checked warehouse, extracts
aspect-level sentiment from review text and answers questions about ratings, categories, cities,
reviewers and activity over time. Every function builds a lazy Spark plan; nothing is collected.
"""

__version__ = "0.1.0"
