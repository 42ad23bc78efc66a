"""Reports on the latest data for every country, area and city."""
