"""Jobs for table creation, reporting, updates and retention."""
