"""Streaming jobs for card payments: hourly fraud rates and per-payment fraud scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.expressions import flag, literal, named_columns
from tallyhouse.models import fraud
from tallyhouse.models.linear_scorer import LinearScorer, as_table
from tallyhouse.operators.screening import mark_rejected
from tallyhouse.plans.questions.fraud import FRAUDS_PER_10000
from tallyhouse.plans.silver.extracts import (
    CARD_PAYMENT,
    PAYMENT_DEDUP_RULE,
    VALID_PAYMENT,
)
from tallyhouse.plans.tables import Tables
from tallyhouse.sources.keyed_table import KeyedTable, RangePartitioning
from tallyhouse.sources.storage import exists, create_small_df
from tallyhouse.streaming.landing import LandingZone

_HOUR_KEY = ["day_index", "hour_of_day"]
_HOUR_SCHEMA = (
    "day_index bigint, hour_of_day int, transactions bigint, fraudes bigint, montant_total double, "
    "fraudes_pour_10000 double"
)
_SCORE_SCHEMA = "row_id bigint, time_s bigint, is_future int, score double"


def _read_payment_stream(spark: SparkSession, landing: LandingZone) -> DataFrame:
    return CARD_PAYMENT.typed(landing.read(spark, CARD_PAYMENT.raw.name))


class HourlyFraudMonitor:
    """Maintain hourly payment, fraud and amount totals (`hours`) and a quarantine of invalid rows under `out_dir`."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self._spark, self._out_dir = spark, out_dir
        self.hours = KeyedTable(
            spark,
            f"{out_dir}/fraud_by_hour",
            _HOUR_SCHEMA,
            _HOUR_KEY,
            RangePartitioning("day_index", 365),
        )
        self.quarantine_path = f"{out_dir}/card_quarantine"

    def follow(self, landing: LandingZone) -> list[StreamingQuery]:
        """Start the streaming queries for the hourly metrics and the quarantine.

        Deduplication has no watermark, so late duplicates are always dropped and the state store keeps every distinct
        payment on disk. Its partition count is fixed by the session's shuffle partitions on the first run.
        """
        payments = _read_payment_stream(self._spark, landing)
        hourly_metrics = (
            VALID_PAYMENT.keep(payments)
            .selectExpr(*_HOUR_KEY, *PAYMENT_DEDUP_RULE.key)
            .dropDuplicates(list(PAYMENT_DEDUP_RULE.key))
            .groupBy(*_HOUR_KEY)
            .agg(
                *named_columns(
                    transactions="count(*)",
                    fraudes="sum(is_fraud)",
                    montant_total="sum(amount)",
                    fraudes_pour_10000=FRAUDS_PER_10000,
                )
            )
        )
        metrics_writer = hourly_metrics.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, batch_id: self.hours.upsert(batch_id, batch_df)
        )
        invalid_payments = CARD_PAYMENT.quarantine(
            CARD_PAYMENT.with_evidence(mark_rejected(payments, [VALID_PAYMENT]))
        )
        quarantine_writer = invalid_payments.writeStream.format("parquet").option(
            "path", self.quarantine_path
        )
        writers = {"hours": metrics_writer, "rejects": quarantine_writer}
        return [
            landing.start(self._spark, writer, self._out_dir, name)
            for name, writer in writers.items()
        ]


class FraudScorer:
    """Train a linear fraud model and score payments, storing the model and the scores under `out_dir`."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self._spark, self._out_dir = spark, out_dir
        self._model_path = f"{out_dir}/fraud_model"
        self._scores_path = f"{out_dir}/fraud_scores"

    def train(self, tables: Tables) -> bool:
        """Fit the model on historical payments and save it with its scaling. Return False if a class is missing."""
        split = fraud.split_by_time(tables)
        model = fraud.linear_model(split)
        if model:
            model_df = as_table(self._spark, model).select(
                "*", *named_columns(cut_time_s=literal(split.cut))
            )
            model_df.write.parquet(self._model_path, mode="overwrite")
        return model is not None

    def follow(self, landing: LandingZone) -> StreamingQuery:
        """Load the saved model once and append a score for every valid incoming payment, including duplicates."""
        model_df = self._spark.read.parquet(self._model_path)
        model = LinearScorer.from_table(model_df)
        is_future = flag(f"time_s > {literal(model_df.first().cut_time_s)}")
        scores = (
            VALID_PAYMENT.keep(_read_payment_stream(self._spark, landing))
            .selectExpr(*CARD_PAYMENT.columns, fraud.LOG_AMOUNT)
            .select(
                *named_columns(
                    row_id="tx_id",
                    time_s="time_s",
                    is_future=is_future,
                    score=model.probability,
                )
            )
        )
        writer = scores.writeStream.format("parquet").option("path", self._scores_path)
        return landing.start(self._spark, writer, self._out_dir, "scores")

    def scores(self) -> DataFrame:
        """Return all scores written so far. `is_future` flags payments after the training cutoff."""
        if not exists(self._spark, self._scores_path):
            return create_small_df(self._spark, [], _SCORE_SCHEMA)
        return self._spark.read.schema(_SCORE_SCHEMA).parquet(self._scores_path)
