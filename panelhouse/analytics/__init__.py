"""Analytics on the prepared tables: returns, factors, cross-sectional statistics, portfolios."""
