"""What comes next: how new accounts develop, who may stop buying, and when a year's figures are final."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens import SPEND_FEATURES
from spendlens.functions.exprs import bounded_broadcast
from spendlens.operators.features import apply_scaler, fit_scaler, scaled_columns
from spendlens.plans.buying import month_of, nearest_segment, segments_of, year_lines
from spendlens.sources.accounts import category_labels, context_labels, read_table
from spendlens.sources.invoices import year_bounds
from spendlens.storage import materialize

HABITS = ["days_since", "invoices", "spend"]


def new_account_growth(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """How soon do accounts opened this year start to buy, how many keep buying, and what do they spend?

    Accounts are grouped by channel and opening month.  Every later month has a
    row, also one without lines.  Lines dated before the account's opening
    month are corrections of an earlier period and don't count.
    """
    start, end = year_bounds(year)
    opened = read_table(spark, data_dir, "new_accounts").where((F.col("opened_at") >= start) & (F.col("opened_at") < end))
    opened = opened.select("account_id", F.col("channel").alias("code"), month_of("opened_at", year).alias("opened_month"))
    opened = opened.join(bounded_broadcast(context_labels(spark, data_dir, "channel"), 1000), "code", "left")
    opened = opened.select("account_id", F.coalesce("label", F.lit("Unknown")).alias("channel_label"), "opened_month")
    group = ["channel_label", "opened_month"]
    lines = read_table(spark, data_dir, "invoice_lines").where((F.col("invoiced_at") >= start) & (F.col("invoiced_at") < end) & F.col("amount_cents").isNotNull())
    lines = lines.select("line_id", "account_id", "amount_cents", month_of("invoiced_at", year).alias("month")).join(opened, "account_id").where("month >= opened_month")
    months = lines.dropDuplicates(["line_id"]).groupBy("account_id", *group, "month").agg(F.sum("amount_cents").alias("cents"), (F.max("amount_cents") > 0).alias("buys"))
    first = F.min(F.when(F.col("buys"), F.col("month"))).over(Window.partitionBy("account_id"))  # at most 12 rows an account
    months = months.withColumn("starts", F.col("month") == first).groupBy(*group, "month").agg(
        F.count_if("buys").alias("n_buying"), F.count_if("starts").alias("starting"), F.sum("cents").alias("net_cents"))
    grid = opened.groupBy(*group).agg(F.count(F.lit(1)).alias("n_accounts")).withColumn("month", F.explode(F.sequence("opened_month", F.lit(12))))
    full = grid.join(months, [*group, "month"], "left").fillna(0, ["n_buying", "starting", "net_cents"])
    started = F.sum("starting").over(Window.partitionBy(*group).orderBy("month"))
    return full.select("channel_label", "opened_month", "month", "n_accounts", "n_buying", started.alias("n_started"), "net_cents")


def _months_before(date: dt.date, months: int) -> Column:
    count = date.year * 12 + date.month - 1 - months
    return F.lit(dt.datetime(count // 12, count % 12 + 1, date.day, tzinfo=dt.timezone.utc)).cast("timestamp")


def buying_habits(purchases: DataFrame, date: dt.date) -> DataFrame:
    """(date_id, account_id, lapsed, features) of accounts that bought in the nine months before a date.

    ``date_id`` 0 is ``date``, and 1 lies three months earlier, when it can
    already be told who bought nothing since.  Lines are added up per invoice
    first, so no account's lines meet in one task.
    """
    ends = [_months_before(date, m) for m in (0, 3)]
    window = F.array(*[F.when((F.col("invoiced_at") >= _months_before(date, m + 9)) & (F.col("invoiced_at") < end), F.lit(i)) for i, (m, end) in enumerate(zip((0, 3), ends, strict=True))])
    later = F.max(F.col("invoiced_at") >= ends[1])
    invoices = purchases.withColumn("date_id", F.explode(F.array_compact(window))).groupBy("account_id", "date_id", "invoice_id").agg(
        F.max("invoiced_at").alias("latest"), F.sum("amount_cents").alias("cents"), later.alias("later"))
    accounts = invoices.groupBy("account_id", "date_id").agg(F.max("latest").alias("latest"), F.count(F.lit(1)).alias("n"), F.sum("cents").alias("cents"), F.max("later").alias("later"))
    # An account that buys after the earlier date is active at ``date`` as well.
    stays = F.max(F.when(F.col("date_id") == 0, F.col("later"))).over(Window.partitionBy("account_id"))
    end = F.when(F.col("date_id") == 0, ends[0]).otherwise(ends[1])
    days = (F.unix_micros(end) - F.unix_micros("latest")) / 86_400e6
    return accounts.select("date_id", "account_id", (~F.coalesce(stays, F.lit(False))).cast("double").alias("lapsed"),
                           F.log1p(days).alias("days_since"), F.log("n").alias("invoices"), F.log1p(F.col("cents") / 100).alias("spend"))


def lapse_risk(spark: SparkSession, data_dir: str, date: dt.date = dt.date(2026, 1, 1), penalty: float = 0.005) -> DataFrame:
    """How likely is each active customer to buy nothing in the next three months?

    A logistic regression learns from the accounts active three months before
    ``date``, of which it is known who stopped.  ``penalty`` weighs the squared
    coefficients of the standardized features.  If all or none of them stopped,
    nothing can be learned and the probability is null.
    """
    lines = read_table(spark, data_dir, "invoice_lines").where((F.col("amount_cents") > 0) & (F.col("invoiced_at") >= _months_before(date, 12)) & (F.col("invoiced_at") < _months_before(date, 0)))
    habits = materialize(buying_habits(lines.select("line_id", "account_id", "invoice_id", "invoiced_at", "amount_cents").dropDuplicates(["line_id"]), date))
    known, active = habits.where("date_id = 1"), habits.where("date_id = 0")
    seen = known.agg(F.min("lapsed"), F.max("lapsed")).first()
    if seen[0] == seen[1]:
        return active.select("account_id", F.lit(None).cast("double").alias("lapse_probability"))
    scale = scaled_columns(fit_scaler(known, HABITS, log=False), log=False)
    features = VectorAssembler(inputCols=HABITS, outputCol="features")
    known, active = (features.transform(df.withColumns(scale)).select("account_id", "lapsed", "features") for df in (known, active))
    model = LogisticRegression(labelCol="lapsed", regParam=2 * penalty, standardization=False, tol=1e-12, maxIter=500).fit(known)
    return model.transform(active).select("account_id", vector_to_array("probability")[1].alias("lapse_probability"))


def snapshot_readiness(spark: SparkSession, data_dir: str, scheme: str = "k2", year: int = 2025, weeks: int = 9) -> DataFrame:
    """How many days after year end do late invoice lines stop changing accounts' segments?

    Lines are added up per account and week of arrival.  Only accounts with a
    late line can change, so only they are scored again for each week.
    """
    labels = [column for _, column, _ in category_labels(spark, data_dir)]
    end = dt.datetime(year + 1, 1, 1, tzinfo=dt.timezone.utc)
    late = sum(((F.col("received_at") >= F.lit(end + dt.timedelta(weeks=w))).cast("int") for w in range(weeks + 1)), F.lit(0))
    lines = year_lines(spark, data_dir, year, ["received_at"]).withColumn("late", late)
    sums = [F.coalesce(F.sum(F.when(F.col("feature") == labels.index(c), F.col("amount_cents"))), F.lit(0)).alias(c) for c in SPEND_FEATURES]
    arrived = lines.groupBy("account_id", "late").agg(*sums)
    total = [F.sum(c).alias(c) for c in SPEND_FEATURES]
    spend = arrived.groupBy("account_id").agg(*total, F.collect_list(F.struct("late", *SPEND_FEATURES)).alias("parts"), F.max("late").alias("last"))  # at most weeks + 2 parts
    euros = [(F.col(c) / 100.0).alias(c) for c in SPEND_FEATURES]
    spend = materialize(spend.where(F.least(*SPEND_FEATURES) >= 0).select("account_id", *euros, "parts", "last"))
    scaler = fit_scaler(spend)
    segment = nearest_segment(apply_scaler(spend, scaler, "account_id"), segments_of(spark, data_dir, scheme))
    scaled = scaled_columns(scaler)
    final = spend.where("last > 0").select("account_id", segment([scaled[c] for c in SPEND_FEATURES]).alias("final"), "parts", F.explode(F.sequence(F.lit(0), F.col("last") - 1)).alias("week"))
    then = [F.greatest(F.expr(f"aggregate(filter(parts, p -> p.late <= week), 0L, (cents, p) -> cents + p.{c})"), F.lit(0)) / 100.0 for c in SPEND_FEATURES]
    snapshots = final.select("week", "final", *[x.alias(c) for x, c in zip(then, SPEND_FEATURES, strict=True)])
    changed = snapshots.select("week", (segment([scaled[c] for c in SPEND_FEATURES]) != F.col("final")).alias("changed"))
    counts = changed.groupBy("week").agg(F.count(F.lit(1)).alias("n_incomplete"), F.count_if("changed").alias("n_relabelled"))
    every = spark.range(weeks + 1).select(F.col("id").cast("int").alias("week")).join(counts, "week", "left").fillna(0)
    return every.select((7 * F.col("week")).alias("days_after"), F.lit(scaler.n).cast("long").alias("n_accounts"), "n_incomplete", "n_relabelled")


NEW_ACCOUNT_GROWTH_SQL = """
WITH opened AS (SELECT account_id, coalesce(label, 'Unknown') AS channel_label, month(opened_at)::INT AS opened_month
  FROM new_accounts LEFT JOIN (SELECT DISTINCT code, label FROM context_codes WHERE context = 'channel') ON code = channel WHERE year(opened_at) = 2025),
lines AS (SELECT DISTINCT ON (line_id) account_id, amount_cents, month(invoiced_at) AS bought FROM invoice_lines WHERE year(invoiced_at) = 2025 AND amount_cents IS NOT NULL),
cells AS (SELECT *, unnest(range(opened_month, 13))::INT AS month FROM opened)
SELECT channel_label, opened_month, month, count(DISTINCT c.account_id) AS n_accounts,
  count(DISTINCT c.account_id) FILTER (bought = month AND amount_cents > 0) AS n_buying, count(DISTINCT c.account_id) FILTER (amount_cents > 0) AS n_started,
  coalesce(sum(amount_cents) FILTER (bought = month), 0)::BIGINT AS net_cents
FROM cells c LEFT JOIN lines l ON l.account_id = c.account_id AND bought BETWEEN opened_month AND month GROUP BY ALL
"""

_SUMS = ", ".join(f"coalesce(sum(amount_cents) FILTER (column_name = '{c}'), 0) AS {c}" for c in SPEND_FEATURES)
_DISTANCE = " + ".join(f"((ln(1 + greatest(x.{c}, 0) / 100.0) - m_{c}) / s_{c} - c_{c}) ** 2" for c in SPEND_FEATURES)
SNAPSHOT_READINESS_SQL = f"""
WITH lines AS (SELECT DISTINCT ON (line_id) l.*, column_name FROM invoice_lines l JOIN spend_categories c ON lower(trim(l.category, ' ' || chr(9))) = lower(c.label)
  WHERE year(invoiced_at) = 2025 AND amount_cents IS NOT NULL),
complete AS (SELECT account_id, {_SUMS} FROM lines GROUP BY ALL HAVING least({", ".join(SPEND_FEATURES)}) >= 0),
scaler AS (SELECT {", ".join(f"avg(ln(1 + {c} / 100.0)) AS m_{c}, coalesce(nullif(stddev_pop(ln(1 + {c} / 100.0)), 0), 1) AS s_{c}" for c in SPEND_FEATURES)} FROM complete),
centres AS (SELECT segment, {", ".join(f"avg((ln(1 + {c} / 100.0) - m_{c}) / s_{c}) AS c_{c}" for c in SPEND_FEATURES)}
  FROM complete JOIN prior_segments USING (account_id), scaler WHERE scheme = 'k2' GROUP BY ALL),
days AS (SELECT unnest(range(0, 64, 7))::INT AS days_after),
snapshots AS (SELECT days_after, account_id, {_SUMS.replace("(column_name", "(received_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' + to_days(days_after) AND column_name")},
    bool_or(received_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' + to_days(days_after)) AS incomplete
  FROM days, lines SEMI JOIN complete USING (account_id) GROUP BY ALL),
final AS (SELECT account_id, arg_min(segment, ({_DISTANCE}, segment)) AS final FROM complete x, scaler, centres GROUP BY ALL),
placed AS (SELECT days_after, account_id, any_value(incomplete) AS incomplete, arg_min(segment, ({_DISTANCE}, segment)) AS segment FROM snapshots x, scaler, centres GROUP BY ALL)
SELECT days_after, count(*) AS n_accounts, count(*) FILTER (incomplete) AS n_incomplete, count(*) FILTER (segment <> final) AS n_relabelled FROM placed JOIN final USING (account_id) GROUP BY ALL
"""
