"""Readers and writers of the stored tables: landed responses, the raw lake,
the market-index snapshot and the status log."""
