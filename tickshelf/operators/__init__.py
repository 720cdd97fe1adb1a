"""Time-series DataFrame transformations that distribute skewed series across tasks."""
