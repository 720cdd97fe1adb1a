"""Jobs that profile data arrival and consolidate the venue feeds."""
