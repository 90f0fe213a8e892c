"""Pipeline stages (ingest, prepare, select, train, evaluate) and their orchestration."""
