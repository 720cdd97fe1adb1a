"""Jobs that filter trades by time and value, and scan them in timestamp order."""
