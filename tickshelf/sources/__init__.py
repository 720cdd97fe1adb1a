"""Data input and output: datasets, synthetic series, venue messages and text exports."""
