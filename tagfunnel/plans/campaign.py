"""Campaign-grain reports over the cleaned sends, leads and invoices.

Every function takes cleaned DataFrames (see :mod:`tagfunnel.sources.cleaning`)
and returns a lazy DataFrame; nothing is collected. Joins are equi-joins on
the campaign key with NULL keys never matching. Event tables are reduced to
per-key aggregates before they meet the campaign rows wherever the semantics
allow, and the campaign rollup is never force-broadcast: it grows with the
data, so adaptive execution decides at run time from its measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagfunnel.functions import (
    bare_sale_key,
    campaign_aging_bucket,
    conversion_period,
    money_sum,
    normalize_brand,
    nz,
    ratio,
    sale_key,
)
from tagfunnel.operators.aggregates import (
    campaign_rollup,
    lead_status_counts,
    merge_outer,
    sale_totals,
)
from tagfunnel.operators.attribution import attach_measures, attribute_by_key
from tagfunnel.operators.reshape import funnel_stages, stack_rows
from tagfunnel.operators.windows import running_total

# Campaign dimensions carried by the campaign-grain reports.
# Order of the conversion curve; NULL comes first.
CURVE_ORDER = ("Master_Campaign_Name", "conversion_days")

DIMS = ("Month", "Business", "Channel", "Master_Campaign_Name", "Sent_Date")

PERFORMANCE_COLUMNS = (
    "Month", "Business", "Channel", "Master_Campaign_Name", "Sent_Date", "Brand_Name",
    "UTM_Campaign_Name", "Sent", "Delivered", "Opened", "Clicked", "Cost", "Lead", "Sale",
    "Revenue", "ROAS",
)

FUNNEL_STAGES = (("Sent", "Sent"), ("Delivered", "Delivered"), ("Opened", "Opened"),
                 ("Clicked", "Clicked"), ("Lead", "Lead"), ("Sale", "Sale"))


def _keyed(df: DataFrame) -> DataFrame:
    return df.where(F.col("utm_key").isNotNull())


def campaign_performance(sends: DataFrame, leads: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per campaign key: engagement, cost, leads, sales, revenue and return on spend.

    One row per key of the send rollup, the NULL key included. ``Lead`` counts
    distinct lead ids of the key, ``Sale`` distinct *unguarded* sale keys
    (invoice number directly followed by model, so a NULL model is not a sale
    and ('1', '23') equals ('12', '3')), ``Revenue`` sums every line. All three
    are 0 when nothing matches; ``Cost`` is not filled and ``ROAS`` is NULL on
    a NULL or zero cost. Events of keys never sent are left out.
    """
    rollup = campaign_rollup(sends)
    lead_agg = _keyed(leads).groupBy("utm_key").agg(F.countDistinct("Lead_Id").alias("Lead"))
    sale_agg = sale_totals(_keyed(invoices), ["utm_key"],
                           bare_sale_key(F.col("Invoice_number"), F.col("Invoice_model_number")))
    joined = attach_measures(rollup, [lead_agg, sale_agg], ["utm_key"], {"Lead": 0, "Sale": 0, "Revenue": 0.0})
    return joined.withColumn("ROAS", ratio(F.col("Revenue"), F.col("Cost"))).select(*PERFORMANCE_COLUMNS)


def campaign_aging(sends: DataFrame, leads: DataFrame, invoices: DataFrame) -> DataFrame:
    """Leads, sales and revenue of each campaign by days since its first send.

    Each side joins the campaign rows to its events by key (campaigns without
    events keep a NULL lag, which lands in ``D90+``) and is grouped by the five
    campaign dimensions and the bucket. The sides are then merged by a full
    outer join on master, bucket and first send day only, so two keys sharing
    those fan out, as the stored dashboard table does.
    """
    campaigns = campaign_rollup(sends).select("utm_key", *DIMS)

    def side(events: DataFrame, date_col: str) -> DataFrame:
        joined = attribute_by_key(_keyed(events), campaigns, keep="campaigns")
        label, order = campaign_aging_bucket(F.datediff(F.col(date_col), F.col("Sent_Date")))
        return joined.withColumns({"Aging_Bucket": label, "Bucket_Order": order})

    lead_side = side(leads.select("utm_key", "Lead_Date", "Lead_Id"), "Lead_Date")
    lead_side = lead_side.groupBy(*DIMS, "Aging_Bucket", "Bucket_Order").agg(
        F.countDistinct("Lead_Id").alias("Lead"))
    sale_side = side(invoices.select("utm_key", "Invoice_Date", "Invoice_number",
                                     "Invoice_model_number", "Invoice_billing_amount"),
                     "Invoice_Date")
    sale_side = sale_totals(sale_side, [*DIMS, "Aging_Bucket", "Bucket_Order"],
                            sale_key(F.col("Invoice_number"), F.col("Invoice_model_number")))
    merged = merge_outer(lead_side, sale_side,
                         on=["Master_Campaign_Name", "Aging_Bucket", "Sent_Date"],
                         dims=[*DIMS, "Aging_Bucket", "Bucket_Order"],
                         measures=["Lead", "Sale", "Revenue"])
    return merged.withColumns({
        "Conversion_Rate": ratio(F.col("Sale"), F.col("Lead")),
        "AOV": ratio(F.col("Revenue"), F.col("Sale")),
    })


def campaign_brand_mix(sends: DataFrame, leads: DataFrame, invoices: DataFrame) -> DataFrame:
    """Lead quality, sales and revenue of each campaign key split by event brand.

    Lead facts per (key, brand of the lead) count distinct ids in total and by
    lower-cased, untrimmed status ``open``, ``qualified`` and ``unqualified``.
    Sale facts per (key, brand of the invoice) count distinct guarded sale keys
    and sum revenue. The facts merge by a full outer join on key and brand
    (NULLs never equal, so a NULL brand gives separate lead and sale rows) and
    hang off every campaign row; a campaign without facts keeps one row of
    NULL brand and NULL measures.
    """
    lead_facts = lead_status_counts(
        _keyed(leads).withColumn("Brand_Name", normalize_brand(F.col("Lead_Brand"))),
        ["utm_key", "Brand_Name"], mode="any_case")
    sale_facts = sale_totals(
        _keyed(invoices).withColumn("Brand_Name", normalize_brand(F.col("Invoice_brand_name"))),
        ["utm_key", "Brand_Name"],
        sale_key(F.col("Invoice_number"), F.col("Invoice_model_number")),
        sales="Total_Sale",
    )
    facts = merge_outer(lead_facts, sale_facts, on=["utm_key", "Brand_Name"],
                        dims=["utm_key", "Brand_Name"],
                        measures=["Total_Lead", "Total_Sale", "Revenue", "Open_Lead",
                                  "Qualified_Lead", "Unqualified_Lead"])
    campaigns = campaign_rollup(sends).select("utm_key", *DIMS, F.col("Brand_Name").alias("Primary_Brand"))
    out = campaigns.join(facts, "utm_key", "left")
    return out.select(
        *DIMS, "Primary_Brand", "Brand_Name", "Total_Lead", "Total_Sale", "Revenue",
        "Open_Lead", "Qualified_Lead", "Unqualified_Lead",
        ratio(F.col("Qualified_Lead"), F.col("Total_Lead")).alias("Qualified_Pct"),
        ratio(F.col("Open_Lead"), F.col("Total_Lead")).alias("Open_Pct"),
        ratio(F.col("Unqualified_Lead"), F.col("Total_Lead")).alias("Unqualified_Pct"),
    )


def _dated(df: DataFrame, date_col: str) -> DataFrame:
    return _keyed(df).where(F.col(date_col).isNotNull())


def _lag(invoice_day: str = "Invoice_Date", lead_day: str = "Lead_Date"):
    """Days from lead to invoice, raised to 1 when below 1."""
    return F.greatest(F.datediff(F.col(invoice_day), F.col(lead_day)), F.lit(1))


def _day_pairs(leads: DataFrame, invoices: DataFrame) -> DataFrame:
    """Distinct (key, lead day, invoice day, lag) over dated leads and invoice lines.

    Built from distinct days only, so its size is bounded by days squared per
    key however many leads and lines a key has.
    """
    lead_days = _dated(leads, "Lead_Date").select("utm_key", "Lead_Date").distinct()
    invoice_days = _dated(invoices, "Invoice_Date").select("utm_key", "Invoice_Date").distinct()
    return invoice_days.join(lead_days, "utm_key").withColumn("lag", _lag())


def _count_by_lag(occ: DataFrame, group: list[str], entity: str, day: str,
                  lags: DataFrame) -> DataFrame:
    """Distinct entities per (group, lag), where an entity's lags follow from its days.

    ``occ`` holds distinct (group, utm_key, day, entity) rows and ``lags``
    distinct (utm_key, day, lag) rows. An entity seen on a single (key, day)
    within its group is counted through a per-(key, day) tally, so the fan-out
    to lags multiplies tallies, not entities. Only entities seen on several
    (key, day) pairs are expanded one by one and de-duplicated.
    """
    from pyspark.sql import Window

    occ = occ.withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy(*group, entity)))
    keys = list(dict.fromkeys(["utm_key", day]))
    single = occ.where(F.col("__n") == 1).groupBy(*dict.fromkeys([*group, *keys])) \
        .agg(F.count(F.lit(1)).alias("__c"))
    single = single.join(lags, keys).groupBy(*group, "lag").agg(F.sum("__c").alias("__cnt"))
    multi = occ.where(F.col("__n") > 1).join(lags, keys) \
        .select(*group, "lag", entity).distinct() \
        .groupBy(*group, "lag").agg(F.count(F.lit(1)).alias("__cnt"))
    return single.unionByName(multi).groupBy(*group, "lag").agg(F.sum("__cnt").alias("__cnt"))


def _sale_rows(invoices: DataFrame) -> DataFrame:
    """Dated, keyed invoice lines as distinct (key, day, guarded sale key), sale key non-null."""
    return _dated(invoices, "Invoice_Date").select(
        "utm_key", "Invoice_Date",
        sale_key(F.col("Invoice_number"), F.col("Invoice_model_number")).alias("sale_key"),
    ).where(F.col("sale_key").isNotNull()).distinct()


def _master_of_key(sends: DataFrame) -> DataFrame:
    return campaign_rollup(sends).select("utm_key", "Master_Campaign_Name")


def conversion_curve(sends: DataFrame, leads: DataFrame, invoices: DataFrame) -> DataFrame:
    """Cumulative sales by days from lead to invoice per master campaign.

    Pairs are every dated lead with every dated invoice line of the same
    non-null key; the lag is raised to 1 when below 1. ``conversions`` counts
    distinct guarded sale keys per (master, lag), so a sale counts once for each
    distinct lag to a lead of its key, and the cumulative share can exceed 1.
    The share's denominator is the master's distinct dated leads; keys without
    a campaign pool under a NULL master whose share is NULL. Only lags that
    occur get a row. Sorted by master (NULL first) and lag.

    The pairs are never built lead by lead: day pairs per key carry the lags,
    and sales are counted through them (see :func:`_count_by_lag`).
    """
    masters = _master_of_key(sends)
    day_pairs = _day_pairs(leads, invoices)
    inv_lags = day_pairs.select("utm_key", "Invoice_Date", "lag").distinct()
    occurring = inv_lags.select("utm_key", "lag").distinct().join(masters, "utm_key", "left") \
        .select("Master_Campaign_Name", "lag").distinct()
    sales = _sale_rows(invoices).join(masters, "utm_key", "left")
    conversions = _count_by_lag(sales, ["Master_Campaign_Name"], "sale_key", "Invoice_Date", inv_lags)
    curve = occurring.alias("o").join(
        conversions.alias("c"),
        F.col("o.Master_Campaign_Name").eqNullSafe(F.col("c.Master_Campaign_Name"))
        & (F.col("o.lag") == F.col("c.lag")), "left",
    ).select("o.Master_Campaign_Name", "o.lag",
             F.coalesce(F.col("c.__cnt"), F.lit(0)).alias("conversions"))
    curve = curve.withColumnRenamed("lag", "conversion_days")
    curve = running_total(curve, ["Master_Campaign_Name"], ["conversion_days"], "conversions",
                          "cumulative_conversions")
    dated_leads = _dated(leads, "Lead_Date").join(masters.where(F.col("Master_Campaign_Name").isNotNull()),
                                                  "utm_key") \
        .groupBy("Master_Campaign_Name").agg(F.countDistinct("Lead_Id").alias("__leads"))
    curve = curve.join(dated_leads, "Master_Campaign_Name", "left")
    return curve.select(
        "Master_Campaign_Name",
        F.col("conversion_days").cast("int").alias("conversion_days"),
        F.col("conversions").cast("long").alias("conversions"),
        F.col("cumulative_conversions").cast("long").alias("cumulative_conversions"),
        ratio(F.col("cumulative_conversions"), F.col("__leads")).alias("cumulative_conversion_pct"),
    ).orderBy(*CURVE_ORDER)


def lead_sale_lag_pairs(leads: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per key and lag: distinct sales, distinct leads and distinct (lead, sale) pairs.

    Pairs are dated leads and dated invoice lines of an equal non-null key; the
    lag is invoice day minus lead day, raised to 1. Every (key, lag) that occurs
    gets a row; NULL sale keys are not counted and repeated rows add nothing.

    Leads and sales of a key never meet one by one: those seen on the same set
    of days are tallied together, and each pair of day sets counts once, with
    the product of its tallies, for every lag between its days.
    """
    day_pairs = _day_pairs(leads, invoices)
    inv_lags = day_pairs.select("utm_key", "Invoice_Date", "lag").distinct()
    lead_lags = day_pairs.select("utm_key", "Lead_Date", "lag").distinct()
    occurring = inv_lags.select("utm_key", "lag").distinct()

    sales = _sale_rows(invoices)
    lead_rows = _dated(leads, "Lead_Date").select("utm_key", "Lead_Date", "Lead_Id") \
        .where(F.col("Lead_Id").isNotNull()).distinct()
    sale_counts = _count_by_lag(sales, ["utm_key"], "sale_key", "Invoice_Date", inv_lags) \
        .withColumnRenamed("__cnt", "sales")
    lead_counts = _count_by_lag(lead_rows, ["utm_key"], "Lead_Id", "Lead_Date", lead_lags) \
        .withColumnRenamed("__cnt", "leads")

    def day_sets(rows: DataFrame, entity: str, day: str, tally: str) -> DataFrame:
        return rows.groupBy("utm_key", entity).agg(F.sort_array(F.collect_set(day)).alias(f"{day}s")) \
            .groupBy("utm_key", f"{day}s").agg(F.count(F.lit(1)).alias(tally))

    lags = F.array_distinct(F.flatten(F.transform("Invoice_Dates", lambda sold: F.transform(
        "Lead_Dates", lambda created: F.greatest(F.datediff(sold, created), F.lit(1))))))
    pair_counts = day_sets(lead_rows, "Lead_Id", "Lead_Date", "__nl") \
        .join(day_sets(sales, "sale_key", "Invoice_Date", "__ns"), "utm_key") \
        .select("utm_key", F.explode(lags).alias("lag"), (F.col("__nl") * F.col("__ns")).alias("__cnt")) \
        .groupBy("utm_key", "lag").agg(F.sum("__cnt").alias("pair_count"))

    out = occurring.join(sale_counts, ["utm_key", "lag"], "left") \
        .join(lead_counts, ["utm_key", "lag"], "left").join(pair_counts, ["utm_key", "lag"], "left")
    return out.select(
        "utm_key", F.col("lag").cast("int").alias("lag"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("sales", "leads", "pair_count")],
    )


def campaign_scorecard(performance: DataFrame, sends: DataFrame, invoices: DataFrame) -> DataFrame:
    """Ten metrics per master campaign, sales in the first send month against later.

    ``L`` and ``C`` sum the performance table's ``Lead`` and ``Cost`` per
    master (NULL one group). An invoice line maps by key to its master and
    first send day: ``Current`` when invoiced by the end of that send month,
    ``Rolling`` when later, neither when a date is missing. ``Delta`` repeats
    ``Rolling`` where present; a NULL master gets zero sales.
    """
    totals = performance.groupBy("Master_Campaign_Name").agg(
        F.sum("Lead").alias("L"), money_sum(F.col("Cost")).alias("C"))
    keys = campaign_rollup(sends).select("utm_key", "Master_Campaign_Name", "Sent_Date")
    lines = _keyed(invoices).join(keys, "utm_key")
    lines = lines.withColumn("__period", conversion_period(F.col("Invoice_Date"), F.col("Sent_Date"), "month_end"))
    lines = lines.where(F.col("__period").isNotNull() & F.col("Master_Campaign_Name").isNotNull())
    by_period = sale_totals(lines, ["Master_Campaign_Name", "__period"],
                            sale_key(F.col("Invoice_number"), F.col("Invoice_model_number")),
                            sales="S", revenue="R")
    sales = by_period.groupBy("Master_Campaign_Name").agg(
        F.sum(F.when(F.col("__period") == "Current", F.col("S"))).alias("CS"),
        F.sum(F.when(F.col("__period") == "Rolling", F.col("S"))).alias("RS"),
        F.sum(F.when(F.col("__period") == "Current", F.col("R"))).alias("CR"),
        F.sum(F.when(F.col("__period") == "Rolling", F.col("R"))).alias("RR"),
    )
    base = totals.join(sales, "Master_Campaign_Name", "left")
    base = base.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ("CS", "RS", "CR", "RR")})
    L, C = F.col("L").cast("double"), F.col("C").cast("double")
    CS, RS, CR, RR = (F.col(c) for c in ("CS", "RS", "CR", "RR"))
    none = F.lit(None).cast("double")

    def row(order, name, current, rolling, delta, total):
        return {"Metric_Order": F.lit(order), "Metric": F.lit(name),
                "Current_Value": current.cast("double"), "Rolling_Value": rolling.cast("double"),
                "Delta_Value": delta.cast("double"), "Total_Value": total.cast("double")}

    rolling_roas = F.when(RR > 0, ratio(RR, C))
    rolling_aov = F.when(RS > 0, ratio(RR, RS))
    rows = [
        row(1, "Lead", nz(L), none, none, L),
        row(2, "Cost", nz(C), none, none, C),
        row(3, "Sale", nz(CS), nz(RS), nz(RS), CS + RS),
        row(4, "Revenue", nz(CR), nz(RR), nz(RR), CR + RR),
        row(5, "Current L2S", ratio(CS, L), none, none, ratio(CS, L)),
        row(6, "Rolling L2S", none, F.when(RS > 0, ratio(RS, L)), none, ratio(CS + RS, L)),
        row(7, "ROAS", ratio(CR, C), rolling_roas, rolling_roas, ratio(CR + RR, C)),
        row(8, "AOV", ratio(CR, CS), rolling_aov, rolling_aov, ratio(CR + RR, CS + RS)),
        row(9, "CPL", ratio(C, L), none, none, ratio(C, L)),
        row(10, "CPS", ratio(C, CS), none, none, ratio(C, CS)),
    ]
    return stack_rows(base, ["Master_Campaign_Name"], rows)


def campaign_funnel(performance: DataFrame) -> DataFrame:
    """Six funnel stages (Sent to Sale) for every row of the performance table; NULLs keep their row."""
    return funnel_stages(performance, DIMS, FUNNEL_STAGES)


def control_totals(aging: DataFrame) -> DataFrame:
    """One row of grand totals over the aging table, fanned-out rows included; NULLs when empty."""
    return aging.agg(
        F.sum("Lead").cast("long").alias("total_lead"),
        F.sum("Sale").cast("long").alias("total_sale"),
        money_sum(F.col("Revenue")).alias("total_revenue"),
    )


def invoice_campaign_mapping(invoices: DataFrame, sends: DataFrame) -> DataFrame:
    """Every invoice line with the campaign names of each send carrying its key.

    A line repeats once per send of its key; a line without such a send keeps
    one row with NULL send columns. The per-key send count is small next to
    the line count, and adaptive execution splits a hot key's partition.
    """
    send_side = sends.select(F.col("utm_key").alias("__k"), "Master_Campaign_Name",
                             "UTM_Campaign_Name", "utm_key")
    lines = invoices.select(F.col("utm_key").alias("__line_key"), "Invoice_number",
                            "Invoice_billing_amount", "Invoice_Date")
    joined = lines.join(send_side, F.col("__line_key") == F.col("__k"), "left")
    return joined.select("Master_Campaign_Name", "UTM_Campaign_Name", "utm_key", "Invoice_number",
                         "Invoice_billing_amount", "Invoice_Date")


def lead_campaign_attribution(leads: DataFrame, sends: DataFrame) -> DataFrame:
    """Every cleaned lead row with the campaign of its key, or marked unattributed."""
    campaigns = campaign_rollup(sends).where(F.col("utm_key").isNotNull()).select(
        "utm_key", "Master_Campaign_Name", "UTM_Campaign_Name", "Channel", "Sent_Date",
        F.lit(True).alias("__hit"))
    joined = leads.select("Lead_Id", "utm_key", "Lead_Date").join(campaigns, "utm_key", "left")
    return joined.select(
        "Lead_Id", "utm_key", "Lead_Date", "Master_Campaign_Name", "UTM_Campaign_Name", "Channel",
        "Sent_Date", F.coalesce(F.col("__hit"), F.lit(False)).alias("attributed"),
        F.datediff(F.col("Lead_Date"), F.col("Sent_Date")).alias("lag_days"),
    )


def master_campaign_leaderboard(performance: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` master campaigns by revenue, ties broken by name; rank 1 is the highest.

    Masters are ranked with a top-k sort (each partition keeps its best ``k``
    rows), so only ``k`` rows per partition ever meet in one task.
    """
    from pyspark.sql import Window

    per_master = performance.where(F.col("Master_Campaign_Name").isNotNull()) \
        .groupBy("Master_Campaign_Name").agg(
            F.count(F.lit(1)).alias("keys"), F.sum("Lead").alias("Lead"), F.sum("Sale").alias("Sale"),
            money_sum(F.col("Revenue")).alias("Revenue"), money_sum(F.col("Cost")).alias("Cost"))
    top = per_master.orderBy(F.col("Revenue").desc(), F.col("Master_Campaign_Name").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("Revenue").desc(), F.col("Master_Campaign_Name").asc()))
    return top.select(
        rank.cast("int").alias("rank"), "Master_Campaign_Name", "keys",
        F.col("Lead").cast("long").alias("Lead"), F.col("Sale").cast("long").alias("Sale"),
        F.col("Revenue").cast("double").alias("Revenue"), F.col("Cost").cast("double").alias("Cost"),
        ratio(F.col("Revenue"), F.col("Cost")).alias("ROAS"),
    )
