"""The analyses, one module per domain, plus reports, models and table publishing."""
