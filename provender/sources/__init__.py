"""Raw table readers with declared schemas, staging projections and table writers."""
