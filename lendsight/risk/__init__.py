"""Risk score analysis: what-if scenarios, monitoring and backtesting."""
