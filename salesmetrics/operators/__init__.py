"""DataFrame-to-DataFrame operators: KPIs, reports, data quality, offsets, snapshots."""
