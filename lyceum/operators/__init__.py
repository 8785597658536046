"""DataFrame -> DataFrame builders of the warehouse, reports, audits and text jobs."""
