"""DataFrame-to-DataFrame operators: cleaning, factors, statistics, portfolios."""
