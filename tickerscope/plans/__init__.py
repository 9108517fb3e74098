"""Jobs that write: publishing KPIs and rankings, ingestion and store upkeep."""
