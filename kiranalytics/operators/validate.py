"""Validation and normalization of the raw customer and order feeds.

Raw records arrive as all-text columns. Each rule is a column expression, and
the failed rules of a record are gathered into one ``errors`` array in a
single projection, so cleaning and quarantining a feed is one pass with no
shuffle. Clean rows are those with no errors; rejects are the exploded
errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiranalytics import config
from kiranalytics.functions import scalars as S

POSITION = ["delivery_date", "source_file", "line_no"]

CUSTOMER_FIELDS = ["customer_id", "customer_name", "mobile_number", "region"]
ORDER_FIELDS = ["order_id", "mobile_number", "order_date_time", "sku_id", "sku_count", "total_amount"]

ERROR_TYPE = "struct<field:string,code:string,value:string>"


def _error(field: str, code: str, cond, value) -> F.Column:
    """An error when ``cond`` holds, else null."""
    return F.when(cond, F.struct(F.lit(field).alias("field"), F.lit(code).alias("code"), value.cast("string").alias("value")))


def _error_list(errors: list) -> F.Column:
    """The errors that apply. ``filter`` keeps their many conditions out of Spark's fused code, see ``time_parts``."""
    return F.filter(F.array(*errors), lambda error: error.isNotNull()).cast(f"array<{ERROR_TYPE}>")


def _checks(field: str, raw, trimmed, invalid) -> list:
    """A 'missing' error for empty text, else an 'invalid' one when ``invalid`` holds."""
    missing = trimmed == ""
    return [_error(field, "missing", missing, raw), _error(field, "invalid", ~missing & invalid, raw)]


def _positions(df: DataFrame) -> list:
    return [c for c in POSITION if c in df.columns]


def _trimmed(rows: DataFrame, fields: list) -> DataFrame:
    """Positions, the raw fields, and each field trimmed (null read as empty) as ``t_<field>``."""
    return rows.select(
        *_positions(rows),
        *[F.col(c) for c in fields],
        *[S.blank_to_empty(c).alias(f"t_{c}") for c in fields],
    )


def validate_customers(rows: DataFrame, regions=config.REGIONS) -> DataFrame:
    """Raw customer records with their cleaned values and an ``errors`` array.

    Rules, after trimming white space (null counts as empty): the id starts
    with the customer prefix; the name has at least two characters; the mobile
    normalizes; the region is one of ``regions`` exactly. Intermediate values
    are separate projections, so each regular expression runs once per row.
    """
    t = _trimmed(rows, CUSTOMER_FIELDS).withColumn("n_mobile", S.normalize_mobile("t_mobile_number"))
    tc = F.col
    errors = (
        _checks("customer_id", tc("customer_id"), tc("t_customer_id"),
                ~tc("t_customer_id").startswith(config.CUSTOMER_ID_PREFIX))
        + _checks("customer_name", tc("customer_name"), tc("t_customer_name"), F.length("t_customer_name") < 2)
        + _checks("mobile_number", tc("mobile_number"), tc("t_mobile_number"), tc("n_mobile").isNull())
        + _checks("region", tc("region"), tc("t_region"), ~tc("t_region").isin(*regions))
    )
    return t.select(
        *_positions(rows),
        tc("t_customer_id").alias("customer_id"),
        S.clean_name("t_customer_name").alias("customer_name"),
        tc("n_mobile").alias("mobile_number"),
        tc("t_region").alias("region"),
        _error_list(errors).alias("errors"),
    )


def validate_orders(rows: DataFrame) -> DataFrame:
    """Raw order lines with typed values and an ``errors`` array.

    Rules: id and SKU carry their prefixes; the mobile normalizes; the time
    parses; the count, truncated toward zero, is at least 1; the amount is
    positive; and, only when count and amount pass, the unit price lies in
    the accepted range (reported as field 'unit_price' with a null value).
    Intermediate values are separate projections, so each regular
    expression runs once per row.
    """
    t = S.with_parsed_time(_trimmed(rows, ORDER_FIELDS), "order_date_time", "p_time")
    t = (
        t.withColumn("n_mobile", S.normalize_mobile("t_mobile_number"))
        .withColumn("p_count", F.coalesce(S.parse_decimal("t_sku_count"), F.lit(0)).try_cast("bigint"))
        .withColumn("p_amount", F.coalesce(S.parse_decimal("t_total_amount"), F.lit(0)))
    )
    tc = F.col
    t = (
        t.withColumn("ok_count", tc("p_count").isNotNull() & (tc("p_count") >= 1) & (tc("p_count") <= 2147483647))
        .withColumn("ok_amount", tc("p_amount") > 0)
        .withColumn("amount", S.to_money(tc("p_amount")))
    )
    t = t.withColumns({
        "unit_price": F.try_divide(tc("amount").cast("double"), tc("p_count").cast("double")),
        "exact_price": F.try_divide(tc("p_amount").cast("double"), tc("p_count").cast("double")),
    })
    count_ok = tc("ok_count")
    amount_ok = tc("ok_amount")
    amount = tc("amount")
    unit_price = tc("unit_price")
    price_bad = count_ok & amount_ok & (
        amount.isNull() | (tc("exact_price") < config.MIN_UNIT_PRICE) | (tc("exact_price") > config.MAX_UNIT_PRICE)
    )
    errors = (
        _checks("order_id", tc("order_id"), tc("t_order_id"), ~tc("t_order_id").startswith(config.ORDER_ID_PREFIX))
        + _checks("mobile_number", tc("mobile_number"), tc("t_mobile_number"), tc("n_mobile").isNull())
        + _checks("order_date_time", tc("order_date_time"), tc("t_order_date_time"), tc("p_time").isNull())
        + _checks("sku_id", tc("sku_id"), tc("t_sku_id"), ~tc("t_sku_id").startswith(config.SKU_PREFIX))
        + _checks("sku_count", tc("sku_count"), tc("t_sku_count"), ~count_ok)
        + _checks("total_amount", tc("total_amount"), tc("t_total_amount"), ~amount_ok)
        + [_error("unit_price", "invalid", price_bad, F.lit(None))]
    )
    return t.select(
        *_positions(rows),
        tc("t_order_id").alias("order_id"),
        tc("n_mobile").alias("mobile_number"),
        tc("p_time").alias("order_date_time"),
        tc("order_date_time").alias("order_date_time_str"),
        tc("t_sku_id").alias("sku_id"),
        F.when(count_ok, tc("p_count").cast("int")).alias("sku_count"),
        amount.alias("total_amount"),
        unit_price.alias("unit_price"),
        _error_list(errors).alias("errors"),
    )


def passing(validated: DataFrame) -> DataFrame:
    """Rows of a validated feed with no errors, without the ``errors`` column.

    Written as an ``inline`` of a zero- or one-element array rather than a
    filter: a filter on the errors would be pushed below the validation
    projections and repeat every rule's regular expressions at the scan.
    """
    cols = [c for c in validated.columns if c != "errors"]
    row_type = validated.select(F.struct(*cols).alias("r")).schema["r"].dataType.simpleString()
    keep = F.when(F.size("errors") == 0, F.array(F.struct(*cols))).otherwise(F.array().cast(f"array<{row_type}>"))
    return validated.select(F.inline(keep))


def clean_customers(rows: DataFrame, regions=config.REGIONS) -> DataFrame:
    """Customer records that pass every rule, with cleaned values; repeats stay."""
    return passing(validate_customers(rows, regions))


def clean_orders(rows: DataFrame) -> DataFrame:
    """Order lines that pass every rule, typed; repeats stay."""
    return passing(validate_orders(rows))


def rejects_of(validated: DataFrame, feed: str) -> DataFrame:
    """One row per error of a validated feed.

    The outer form keeps the optimizer from adding a filter on the errors, which would repeat every rule at the scan.
    """
    errors = validated.select(F.lit(feed).alias("feed"), *_positions(validated), F.inline_outer("errors"))
    return errors.where(F.col("code").isNotNull())


def rejected_records(customer_rows: DataFrame, order_rows: DataFrame, regions=config.REGIONS) -> DataFrame:
    """One row per failed rule per rejected record of either feed.

    ``code`` is 'missing' for empty or null text and 'invalid' otherwise;
    ``value`` is the raw untrimmed text.
    """
    return rejects_of(validate_customers(customer_rows, regions), "customers").unionByName(
        rejects_of(validate_orders(order_rows), "orders")
    )


def reject_counts(rejects: DataFrame) -> DataFrame:
    """Errors and distinct rejected rows per (feed, field, code)."""
    return rejects.groupBy("feed", "field", "code").agg(
        F.count(F.lit(1)).alias("error_count"),
        F.count_distinct("source_file", "line_no").alias("rejected_rows"),
    )


def redacted_rejects(rejects: DataFrame) -> DataFrame:
    """Rejects ready for export: raw mobile values masked, all else unchanged."""
    return rejects.withColumn(
        "value", F.when(F.col("field") == "mobile_number", S.mask_value("value")).otherwise(F.col("value"))
    )


def normalize_mobiles(customer_rows: DataFrame, order_rows: DataFrame) -> DataFrame:
    """Every distinct raw mobile text of both feeds with its normalized form and row count.

    Rows are counted per distinct text first, so the normalization runs once
    per distinct value rather than once per row.
    """
    raw = customer_rows.select(F.col("mobile_number").alias("raw_mobile")).unionByName(
        order_rows.select(F.col("mobile_number").alias("raw_mobile"))
    )
    counts = raw.filter(F.col("raw_mobile").isNotNull()).groupBy("raw_mobile").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw_mobile", S.normalize_mobile("raw_mobile").alias("normalized"), "rows")


def parse_order_times(order_rows: DataFrame) -> DataFrame:
    """Every distinct raw order time text with its parsed timestamp and row count."""
    counts = (
        order_rows.filter(F.col("order_date_time").isNotNull())
        .groupBy(F.col("order_date_time").alias("raw_time"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return counts.select("raw_time", S.parse_order_time("raw_time").alias("parsed"), "rows")


def parse_amounts(order_rows: DataFrame) -> DataFrame:
    """Every distinct amount or count text with its lenient numeric value (0 if unparsable)."""
    cells = order_rows.select(F.col("total_amount").alias("raw_text")).unionByName(
        order_rows.select(F.col("sku_count").alias("raw_text"))
    )
    counts = cells.filter(F.col("raw_text").isNotNull()).groupBy("raw_text").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw_text", S.parse_number("raw_text", 0.0).alias("value"), "rows")


def clean_names(customer_rows: DataFrame) -> DataFrame:
    """Every distinct raw customer name with its cleaned form and row count."""
    counts = (
        customer_rows.filter(F.col("customer_name").isNotNull())
        .groupBy(F.col("customer_name").alias("raw_name"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return counts.select("raw_name", S.clean_name("raw_name").alias("cleaned"), "rows")


REQUIRED_ORDER_COLUMNS = ("order_id", "mobile_number", "order_date_time", "total_amount")


def conform_orders(order_rows: DataFrame) -> DataFrame:
    """Coerce raw order lines to typed columns without dropping any.

    Bad times become null, bad amounts 0 and bad counts 1; parsed values are
    kept even when zero, negative or fractional. Fails when a required column
    is missing.
    """
    missing = [c for c in REQUIRED_ORDER_COLUMNS if c not in order_rows.columns]
    if missing:
        raise ValueError(f"order records lack required columns: {missing}")
    sku = F.col("sku_id") if "sku_id" in order_rows.columns else F.lit(None).cast("string")
    count = F.col("sku_count") if "sku_count" in order_rows.columns else F.lit(None).cast("string")
    parsed = S.with_parsed_time(order_rows, "order_date_time", "p_time")
    return parsed.select(
        *_positions(order_rows),
        "order_id",
        "mobile_number",
        F.col("p_time").alias("order_date_time"),
        sku.alias("sku_id"),
        S.parse_number(count, 1.0).alias("sku_count"),
        S.to_money(F.coalesce(S.parse_decimal("total_amount"), F.lit(0))).alias("total_amount"),
    )


SENSITIVE_WORDS = ("password", "token", "key", "secret")
MASKED_COLUMNS = ("mobile_number", "phone")


def redact_columns(df: DataFrame) -> DataFrame:
    """Redact columns by name, case-insensitively.

    Names containing a sensitive word are replaced by '[MASKED]'; mobile and
    phone columns keep their first and last two characters.
    """
    cols = []
    for name in df.columns:
        low = name.lower()
        if any(w in low for w in SENSITIVE_WORDS):
            cols.append(F.lit("[MASKED]").alias(name))
        elif low in MASKED_COLUMNS:
            cols.append(S.mask_value(F.col(name).cast("string")).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


# The same result in DuckDB SQL (tables registered as views under their names), used by the tests.
MASK_CONTACTS_SQL = """
SELECT customer_id, customer_name,
       CASE WHEN mobile_number IS NULL OR length(mobile_number) = 0 THEN ''
            WHEN length(mobile_number) < 4 THEN repeat('*', length(mobile_number))
            ELSE left(mobile_number, 2) || repeat('*', length(mobile_number) - 4) || right(mobile_number, 2) END
         AS mobile_number,
       region, created_at, updated_at
FROM customer_master
"""
