"""What the products that customers opened and closed tell about them.

A holding lasts from the day it was opened up to, not including, the day it was
closed. Repeated deliveries of a holding are identical copies; reports here
reduce holdings to distinct values before anything depends on their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.stats import rate

#: Stands for the closing day of holdings that are still open.
OPEN_END = "DATE'9999-12-31'"


def churn_reasons(accounts: DataFrame, holdings: DataFrame) -> DataFrame:
    """Customers who left and their balances per reason recorded on the last day they closed a product.

    A customer with several reasons on that day counts under each. Customers
    without a closed product, or without a recorded reason, count under NULL.
    """
    leavers = accounts.where("exited = 1").select("customer_id", F.coalesce("balance", F.lit(0)).alias("balance"))
    closed = holdings.where("closed_on is not null")
    last_day = closed.groupBy("customer_id").agg(F.max("closed_on").alias("closed_on"))
    reasons = closed.join(last_day, ["customer_id", "closed_on"]).select("customer_id", "close_reason").distinct()
    grouped = leavers.join(reasons, "customer_id", "left").groupBy("close_reason").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("balance").cast("decimal(28,2)").alias("lost_balance")
    )
    return grouped.select(
        "close_reason", "customers", rate(F.col("customers"), F.lit(leavers.count())).alias("customer_share"), "lost_balance"
    )


def _month(day: Column) -> Column:
    """Months since year 0."""
    return F.year(day) * 12 + F.month(day) - 1


def _first_days_before(day: Column) -> Column:
    """The number of the first month whose first day is ``day`` or later."""
    return _month(day) + (F.dayofmonth(day) > 1).cast("int")


def customer_stays(holdings: DataFrame) -> DataFrame:
    """Periods without a break in which customers were with the bank, as seen on the first day of each month.

    One row per start or end: ``customer_id``, ``month`` (the first one with,
    or again without the customer) and ``joins``. Overlapping and adjoining
    holdings form one stay. Holdings are reduced to the latest end per
    customer and starting month first, so a customer has at most one row per
    month, however many holdings.
    """
    day, end = F.col("opened_on"), F.coalesce("closed_on", F.expr(OPEN_END))
    spans = holdings.select("customer_id", _first_days_before(day).alias("start"), _first_days_before(end).alias("end"))
    spans = spans.where("start < end").groupBy("customer_id", "start").agg(F.max("end").alias("end"))

    customer = Window.partitionBy("customer_id").orderBy("start")
    spans = spans.withColumn("so_far", F.max("end").over(customer.rowsBetween(Window.unboundedPreceding, -1)))
    spans = spans.withColumn("latest", F.greatest("end", "so_far")).withColumn("next", F.lead("start").over(customer))
    starts = F.when(F.col("so_far").isNull() | (F.col("start") > F.col("so_far")), F.struct(F.col("start").alias("month"), F.lit(True).alias("joins")))
    ends = F.when(F.col("next").isNull() | (F.col("next") > F.col("latest")), F.struct(F.col("latest").alias("month"), F.lit(False).alias("joins")))
    return spans.select("customer_id", F.inline(F.array_compact(F.array(starts, ends))))


def customer_movement_by_month(holdings: DataFrame) -> DataFrame:
    """Customers at the start and end of each calendar month, and those lost and gained between.

    Every month from the first opened product to the last change is listed.
    Who is with the bank on the first day of a month follows from the stays
    that began and ended until then, so no holding is spread over its months.
    """
    moves = customer_stays(holdings).groupBy("month").agg(
        F.count_if("joins").alias("joined"), F.count_if(~F.col("joins")).alias("left")
    )
    last = F.greatest(F.max("opened_on"), F.max("closed_on"))
    bounds = holdings.agg(_month(F.min("opened_on")).alias("first"), _month(last).alias("last")).where("first is not null")
    months = bounds.select(F.explode(F.sequence("first", F.col("last") + 1)).alias("month"), "first")
    # One task orders these rows, one per month of the bank's history.
    calendar = Window.orderBy("month")
    counted = months.join(moves, "month", "left").na.fill(0, ["joined", "left"])
    counted = counted.withColumn("closing_customers", F.sum(F.col("joined") - F.col("left")).over(calendar))
    counted = counted.select(
        F.make_date(F.expr("(month - 1) div 12").cast("int"), (F.col("month") - 1) % 12 + 1, F.lit(1)).alias("month"),
        F.lag("closing_customers").over(calendar).alias("opening_customers"),
        F.col("left").alias("lost_customers"),
        F.col("joined").alias("gained_customers"),
        "closing_customers",
    )
    return counted.where("opening_customers is not null").withColumn(
        "churn_rate", rate(F.col("lost_customers"), F.col("opening_customers"))
    ).orderBy("month")


def products_used_together(holdings: DataFrame) -> DataFrame:
    """Distinct ``customer_id``, ``product`` and ``with_product`` of holdings that share at least one day.

    Two holdings overlap if one lasts on the day on which the other was
    opened. So each opening looks up, for every other product of the customer,
    the latest end of the holdings opened until that day, a running maximum.
    Holdings are never paired with each other.
    """
    end = F.coalesce("closed_on", F.expr(OPEN_END))
    spans = holdings.where((F.col("opened_on") < end) & F.col("customer_id").isNotNull() & F.col("product").isNotNull())
    spans = spans.groupBy("customer_id", "product", "opened_on").agg(F.max(end).alias("end"))
    spans = spans.withColumn("products", F.collect_set("product").over(Window.partitionBy("customer_id")))
    openings = spans.where(F.size("products") > 1).select("customer_id", "product", "opened_on", "end", F.explode("products").alias("other"))
    # Dealt out again, as there are now more rows than one task should sort along with the customers' products.
    openings = openings.repartition("customer_id", "other")
    until = Window.partitionBy("customer_id", "other").orderBy("opened_on").rangeBetween(Window.unboundedPreceding, 0)
    latest = F.max(F.when(F.col("product") == F.col("other"), F.col("end"))).over(until)
    found = openings.withColumn("latest", latest).where("product != other and latest > opened_on")
    pairs = found.select("customer_id", F.least("product", "other").alias("one"), F.greatest("product", "other").alias("two")).distinct()
    both = [F.struct(F.col(a).alias("product"), F.col(b).alias("with_product")) for a, b in (("one", "two"), ("two", "one"))]
    return pairs.select("customer_id", F.inline(F.array(*both)))


def product_affinity(holdings: DataFrame) -> DataFrame:
    """Per pair of products: customers who used both at once, the pair's confidence and its lift over chance."""
    lasting = holdings.where("closed_on is null or opened_on < closed_on").select("customer_id", "product").distinct()
    everyone = F.lit(lasting.select("customer_id").distinct().count())
    # Each product's holders are counted as a pair of the product with itself.
    used = products_used_together(holdings).select("product", "with_product")
    used = used.union(lasting.select("product", F.col("product").alias("with_product")))
    pairs = used.groupBy("product", "with_product").agg(F.count(F.lit(1)).alias("customers"))
    holders = F.max(F.when(F.col("product") == F.col("with_product"), F.col("customers")))
    pairs = pairs.withColumn("holders", holders.over(Window.partitionBy("product")))
    pairs = pairs.withColumn("with_holders", holders.over(Window.partitionBy("with_product")))
    confidence = rate(F.col("customers"), F.col("holders"))
    return pairs.where("product != with_product").select(
        "product",
        "with_product",
        "customers",
        confidence.alias("confidence"),
        (confidence / rate(F.col("with_holders"), everyone)).alias("lift"),
    ).orderBy(F.desc("customers"), "product", "with_product")


BASKET_BROADCAST_LIMIT = 100_000


def cross_sell_offers(holdings: DataFrame, broadcast_limit: int = BASKET_BROADCAST_LIMIT) -> DataFrame:
    """For each customer the product to offer next: the one most often held along with a product they hold.

    ``score`` is the share of the holders of ``because_of`` who also hold
    ``offer``. Ties go to the first name. Customers who hold the same products
    get the same offer, so offers are worked out once per distinct basket and
    then handed to its customers. Nobody is offered a product they hold, and
    customers who hold every product get no offer. The bank's product codes,
    a short list, travel with the query.
    """
    baskets = holdings.where("closed_on is null").groupBy("customer_id").agg(F.array_sort(F.collect_set("product")).alias("basket"))
    kinds = baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("customers"))
    held = kinds.select("basket", "customers", F.explode("basket").alias("held"))
    holders = held.groupBy("held").agg(F.sum("customers").alias("holders"))
    pairs = held.select("held", "customers", F.explode("basket").alias("offer")).groupBy("held", "offer").agg(F.sum("customers").alias("both"))
    rates = pairs.join(holders, "held").select("held", "offer", rate(F.col("both"), F.col("holders")).alias("rate"))

    catalogue = sorted(r.held for r in holders.select("held").collect())
    lacking = F.array_except(F.array(*[F.lit(p) for p in catalogue]).cast("array<string>"), F.col("basket"))
    options = held.select("basket", "held", F.explode(lacking).alias("offer")).join(rates, ["held", "offer"], "left")
    # The least of (-score, offer, held) has the highest score, then the first names.
    best = options.groupBy("basket").agg(F.min(F.struct((-F.coalesce("rate", F.lit(0.0))).alias("minus"), "offer", "held")).alias("best"))
    if best.count() <= broadcast_limit:
        best = F.broadcast(best)
    return baskets.join(best, "basket").select(
        "customer_id", "best.offer", F.abs("best.minus").alias("score"), F.col("best.held").alias("because_of")
    )
