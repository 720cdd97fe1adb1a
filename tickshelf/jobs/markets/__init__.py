"""Market analytics jobs: prices, quotes, sizes and statistical models."""
