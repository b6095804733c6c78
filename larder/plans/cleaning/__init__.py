"""Jobs that clean the raw dump and store the results."""
