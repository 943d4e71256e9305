"""Reports on production, rainfall impact, fleet activity and fuel consumption."""
