"""User models: behaviour segments, churn risk and automation scores.

Features are per-user aggregates computed by Spark; models come from
``pyspark.ml`` and train distributed.  Seeds are fixed so reruns agree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators.records import mapped_records, non_empty
from clickflow.session import ensure_checkpoint_dir
from clickflow.sources import raw_log_lines

N_SEGMENTS = 4
SEED = 7
CHURN_HORIZON_DAYS = 7

FEATURES = [
    "n_records",
    "n_days",
    "n_visits",
    "n_actions",
    "n_frames",
    "n_stocks",
    "web_share",
    "records_per_day",
]
# Days since the user last opened the app come on top for churn.
CHURN_FEATURES = [*FEATURES, "recency"]


def user_features(records: DataFrame) -> DataFrame:
    """Activity features per user over the given records."""
    m = F.col("map_col")
    df = records.where(F.col("user_id").isNotNull())
    feats = df.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("hp_stat_date").alias("n_days"),
        F.count(F.when(F.col("log_type") == 1, F.lit(1))).alias("n_visits"),
        F.count(F.when(F.col("log_type") == 2, F.lit(1))).alias("n_actions"),
        F.countDistinct(non_empty(m["frameid"])).alias("n_frames"),
        F.countDistinct(non_empty(m["scode_id"])).alias("n_stocks"),
        F.avg((F.col("source") == 3).cast("double")).alias("web_share"),
        F.max("hp_stat_date").alias("last_day"),
    )
    return feats.withColumn("records_per_day", F.col("n_records") / F.col("n_days"))


def _log_features(df: DataFrame, names: list[str] = FEATURES) -> DataFrame:
    for c in names:
        df = df.withColumn(f"__log_{c}", F.log1p(F.col(c).cast("double")))
    return df


def _assembled(cols):
    return VectorAssembler(inputCols=[f"__log_{c}" for c in cols], outputCol="__raw_features")


def _saved(df: DataFrame) -> DataFrame:
    """Features are read by several fitting passes: compute them once and
    keep them in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def user_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """KMeans segments of users over log-scaled, standardised activity features."""
    feats = _saved(_log_features(user_features(mapped_records(raw_log_lines(spark, data_dir)))))
    pipe = Pipeline(
        stages=[
            _assembled(FEATURES),
            StandardScaler(inputCol="__raw_features", outputCol="__features", withMean=True, withStd=True),
            KMeans(featuresCol="__features", predictionCol="segment", k=N_SEGMENTS, seed=SEED),
        ]
    )
    model = pipe.fit(feats)
    return model.transform(feats).select(
        "user_id", F.col("segment").cast("int").alias("segment"), *FEATURES
    )


def churn_examples(records: DataFrame, last_day: str) -> DataFrame:
    """Features of the users who opened the app in the ``CHURN_HORIZON_DAYS`` days up to ``last_day``."""
    end = F.lit(last_day).cast("date")
    age = F.date_diff(end, F.col("hp_stat_date").cast("date"))
    window = records.where(age.between(0, CHURN_HORIZON_DAYS - 1))
    opened = window.where("log_type = 1").groupBy("user_id").agg(F.min(age).alias("recency"))
    return _log_features(user_features(window).join(opened, "user_id"), CHURN_FEATURES)


def churn_scores(records: DataFrame, last_day: str) -> DataFrame:
    """Chance that each user active up to ``last_day`` doesn't open the app in the days that follow.

    The model learns from the window before: the same features one horizon
    earlier, and who opened the app since.  If all of those users stayed, or
    all left, their smoothed rate is everyone's score.
    """
    cutoff = (dt.date.fromisoformat(last_day) - dt.timedelta(days=CHURN_HORIZON_DAYS)).isoformat()
    since = F.col("hp_stat_date").between(cutoff, last_day) & (F.col("hp_stat_date") != cutoff) & (F.col("log_type") == 1)
    back = records.where(since).select("user_id").distinct().withColumn("back", F.lit(True))
    label = F.when(F.col("back").isNull(), 1.0).otherwise(0.0)
    train = _saved(churn_examples(records, cutoff).join(back, "user_id", "left").withColumn("label", label))
    now = churn_examples(records, last_day)
    users, left = train.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if left in (0, users):
        scored, p = now, F.lit((left + 1) / (users + 2))
    else:
        pipe = Pipeline(
            stages=[
                _assembled(CHURN_FEATURES),
                StandardScaler(inputCol="__raw_features", outputCol="__features", withMean=True, withStd=True),
                LogisticRegression(featuresCol="__features", labelCol="label", maxIter=50, regParam=0.01),
            ]
        )
        scored, p = pipe.fit(train).transform(now), vector_to_array("probability")[1]
    return scored.select("user_id", "last_day", p.alias("churn_probability"), (p >= 0.5).alias("predicted_churn"))


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that an active user does not open the app within the next seven days."""
    m = F.col("map_col")
    pages = F.create_map(*[x for key in ("frameid", "scode_id") for x in (F.lit(key), F.coalesce(m[key], F.lit("")))])
    records = mapped_records(raw_log_lines(spark, data_dir)).where(F.col("user_id").isNotNull())
    records = _saved(records.select("user_id", "hp_stat_date", "log_type", "source", pages.alias("map_col")))
    last_day = records.agg(F.max("hp_stat_date")).first()[0]
    return churn_scores(records, last_day or "1970-01-01")


def bot_account_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score in [0, 1] of how automated an account's traffic looks.

    Signals, each scaled to [0, 1]: the account's largest share of a day's
    records, its records per active hour, the share of its action events
    that repeat an earlier event id, and how few distinct pages it visits
    for its volume.  The score is their mean.
    """
    records = mapped_records(raw_log_lines(spark, data_dir))
    m = F.col("map_col")
    # One shared pre-aggregation per (user, day, hour, event id, page);
    # every signal below is derived from it, so lines are decoded once.
    grain = records.groupBy(
        "user_id",
        "hp_stat_date",
        F.floor(F.unix_seconds("received_at") / 3600).alias("hour"),
        non_empty(m["eid"]).alias("eid"),
        non_empty(m["frameid"]).alias("frameid"),
    ).agg(F.count(F.lit(1)).alias("__c"))
    day_totals = grain.groupBy("hp_stat_date").agg(F.sum("__c").alias("__day_n"))
    df = grain.where(F.col("user_id").isNotNull())
    per_day = df.groupBy("user_id", "hp_stat_date").agg(F.sum("__c").alias("__n")).join(day_totals, "hp_stat_date")
    share = per_day.groupBy("user_id").agg(F.max(F.col("__n") / F.col("__day_n")).alias("max_day_share"))
    eids = df.where(F.col("eid").isNotNull()).groupBy("user_id", "eid").agg(F.sum("__c").alias("__c"))
    repeats = eids.groupBy("user_id").agg((F.sum(F.col("__c") - 1) / F.sum("__c")).alias("repeat_share"))
    base = df.groupBy("user_id").agg(
        F.sum("__c").alias("n_records"),
        F.countDistinct("hp_stat_date", "hour").alias("__hours"),
        F.countDistinct("frameid").alias("__frames"),
    )
    out = base.join(share, "user_id").join(repeats, "user_id", "left").select(
        "user_id",
        "n_records",
        (F.col("n_records") / F.col("__hours")).alias("records_per_hour"),
        "max_day_share",
        F.coalesce("repeat_share", F.lit(0.0)).alias("repeat_share"),
        (1.0 - F.least(F.lit(1.0), (F.col("__frames") + 1) / F.sqrt(F.col("n_records")))).alias("page_narrowness"),
    )
    rate_signal = F.least(F.lit(1.0), F.log10(F.col("records_per_hour") + 1) / 3.0)
    share_signal = F.least(F.lit(1.0), F.col("max_day_share") * 10)
    score = (rate_signal + share_signal + F.col("repeat_share") + F.greatest(F.lit(0.0), F.col("page_narrowness"))) / 4.0
    return out.withColumn("bot_score", score)
