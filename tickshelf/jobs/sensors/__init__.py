"""Jobs that monitor sensors for faults, outages, outliers and upload delays."""
