"""The tables of one ledger folder and the frames every job derives from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fraudscope.config import DEFAULT, RiskConfig
from fraudscope.operators.enrich import ProfileSnapshot, build_snapshot
from fraudscope.session import stored
from fraudscope.sources import ledger, schemas


class LedgerData:
    """Lazy access to a folder holding `<name>.parquet` tables.

    ledger_train (labelled history), ledger_test (later traffic), score_template,
    draft_scores, fold_scores, stop_curves and ledger_feed. Derived frames (the clean
    history H, the risky targets, the profile snapshot) are built once per instance.
    """

    def __init__(self, spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT):
        self.spark, self.folder, self.cfg = spark, folder.rstrip("/"), cfg

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str, schema=None) -> DataFrame:
        return ledger.read_table(self.spark, self.path(name), schema)

    @cached_property
    def train_raw(self) -> DataFrame:
        return self.table("ledger_train", schemas.LABELLED)

    @cached_property
    def test_raw(self) -> DataFrame:
        return self.table("ledger_test", schemas.UNLABELLED)

    @cached_property
    def template(self) -> DataFrame:
        return self.table("score_template", schemas.SCORES)

    @cached_property
    def draft(self) -> DataFrame:
        """The draft with the columns its file has, so that the column check sees them."""
        return self.table("draft_scores")

    @cached_property
    def fold_scores(self) -> DataFrame:
        return self.table("fold_scores", schemas.FOLD_SCORES)

    @cached_property
    def stop_curves(self) -> DataFrame:
        return self.table("stop_curves", schemas.STOP_CURVES)

    @cached_property
    def history(self) -> DataFrame:
        """H: the clean labelled history."""
        return ledger.clean_history(self.train_raw, self.cfg)

    @cached_property
    def stored_history(self) -> DataFrame:
        """H written once, for jobs that read it many times."""
        return stored(self.history, "history")

    @cached_property
    def risk_history(self) -> DataFrame:
        return self.history.where(ledger.risk_flag(self.cfg))

    @cached_property
    def test(self) -> DataFrame:
        """Every unlabelled row with its operation normalised."""
        return ledger.with_normalised_operation(self.test_raw)

    @cached_property
    def targets(self) -> DataFrame:
        """Unlabelled rows of the risky operation."""
        return ledger.risk_targets(self.test_raw, self.cfg)

    @cached_property
    def snapshot(self) -> ProfileSnapshot:
        return build_snapshot(self.stored_history, self.cfg)
