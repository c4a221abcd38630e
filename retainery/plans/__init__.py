"""End-to-end plans: the four phase jobs and the chained workflow behind them."""
