"""Countries without a sale for some hours, kept current while a topic is read as a stream.

The state has the first and the last sale of each country and day. A longer break than a day
can only lie between two such days, so these rows give every silence exactly, in whatever order
the messages arrive, and no message is ever too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.operators.running import with_earlier

DAY = 86_400_000_000  # microseconds


def sale_days(events: DataFrame) -> DataFrame:
    """First and last sale per country and day, and the last message of any kind, in microseconds."""
    time = F.unix_micros("kafka_timestamp")
    sale = F.when(F.col("country").isNotNull() & F.col("order_id").isNotNull(), time)
    country = F.when(sale.isNotNull(), F.col("country"))
    timed = events.select(country.alias("country"), F.floor(time / DAY).alias("day"), sale.alias("sale"), time.alias("message"))
    return timed.groupBy("country", "day").agg(F.min("sale").alias("first_sale"), F.max("sale").alias("last_sale"), F.max("message").alias("last_message"))


def silences(days: DataFrame, hours: int = 24) -> DataFrame:
    """Every time over ``hours`` (24 at least) from one sale of a country to its next, or to the newest message.

    Returns ``country, silent_from, silent_until``; the last is null while the silence goes on.
    """
    if hours < 24:
        raise ValueError("a silence has at least 24 hours")
    limit = hours * 3_600_000_000
    sales = days.where("country is not null").withColumn("month", F.floor(F.col("day") / 31))
    broken = with_earlier(sales, ["country"], "month", [F.col("day")], before=("max", "last_sale"))
    broken = broken.where(F.col("first_sale") - F.col("before") > limit).select("country", F.col("before").alias("silent_from"), F.col("first_sale").alias("silent_until"))
    newest = F.broadcast(days.agg(F.max("last_message").alias("newest")))
    lasting = sales.groupBy("country").agg(F.max("last_sale").alias("silent_from")).crossJoin(newest).where(F.col("newest") - F.col("silent_from") > limit)
    found = broken.union(lasting.select("country", "silent_from", F.lit(None).cast("long")))
    return found.select("country", *(F.timestamp_micros(x).alias(x) for x in ("silent_from", "silent_until")))
