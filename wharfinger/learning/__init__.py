"""Models built from the clean tables. Each is trained only on data before a cutoff date and evaluated on the rest."""
