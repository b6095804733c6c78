"""Data quality checks on the dump and audits of the rows dropped during cleaning."""
