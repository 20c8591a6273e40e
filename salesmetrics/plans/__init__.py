"""Jobs taking (spark, tables_dir, ...): batch KPIs, topic health, snapshots, publishing, streams."""
