"""Query plan building blocks that preserve parallelism under heavy key skew."""
