"""Sales KPI engine on Spark.

Turns raw sale messages (from a topic, a stored topic table or landing files) and typed
sale exports into revenue, order and average-order-value KPIs, with reports, data
quality checks, versioned CSV snapshots and Structured Streaming jobs that keep the
KPIs current.
"""

DEFAULT_TOPIC = "storefront.sales"
