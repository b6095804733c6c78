"""Jobs that apply the change feed to the catalog."""
