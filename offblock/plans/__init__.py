"""Query plan helpers that keep results exact and tasks balanced under data skew."""
