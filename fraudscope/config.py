"""Settings of the risk engine, with the values the scorer was tuned with as defaults."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class RiskConfig:
    """Column roles, windows, smoothing, folds, learners and the publication gate.

    Every job takes one of these; the defaults reproduce the tuned scorer. Window sizes
    drive the pace divisors (20 / 5 = 4, 10 / 5 = 2), so changing them keeps the ratios
    consistent.
    """

    # The operation codes a usable ledger row may carry, after trimming and lower-casing.
    operations: tuple[str, ...] = ("op_01", "op_02", "op_03", "op_04", "op_05")
    # The operation in which fraud occurs; every model only scores this type.
    risk_operation: str = "op_03"
    # Trailing velocity windows, in periods, ending at the history's last period.
    window_long: int = 20
    window_mid: int = 10
    window_short: int = 5
    # Added to denominators of ratios and z-scores.
    eps: float = 1e-6
    # Pseudo-count of the receiver fraud-rate shrinkage towards the prior.
    smoothing: float = 10.0
    # Backtest cuts (first validation period) and the length of the stop window.
    cuts: tuple[int, ...] = (75, 85, 95)
    stop_periods: int = 15
    # Blend weights of learner a tried by the search.
    blend_grid: tuple[float, ...] = (0.0, 0.1, 0.2, 0.3, 0.4, 0.5)
    # Early stopping: patience and cap on the number of trees.
    patience: int = 100
    max_trees: int = 3000
    # Trees that early stopping adds at a time before it measures them.
    tree_step: int = 100
    # Final tree count: max(min_final_trees, floor(tree_scale * median best count)).
    min_final_trees: int = 50
    tree_scale: float = 1.3
    # Seeds of the final ensembles and of the backtest fits.
    seeds_a: tuple[int, ...] = (42, 123, 777)
    seeds_b: tuple[int, ...] = (42, 99)
    backtest_seed: int = 42
    # Backtest folds worked on at the same time; their many short Spark jobs share the executors.
    parallel_fits: int = 3
    learning_rate: float = 0.03
    # The backtest mean AP a run must reach before its scores may replace the published ones.
    gate_bar: float = 0.361
    # Value given to missing features in the learners' numeric input.
    missing_value: float = -999.0
    # Allowed rank error of the approximate quantiles, as a share of the group size.
    approx_rank_error: float = 0.01
    # Relative standard deviation of the approximate distinct counts.
    approx_distinct_rsd: float = 0.01
    # Score buckets per unit interval used by the approximate average precision.
    approx_ap_buckets: int = 20000
    # Streaming: periods start at this UTC instant and last period_hours each.
    feed_epoch: str = "2026-01-01 00:00:00"
    period_hours: int = 6
    # A live row later than this after its period ended is set aside as late.
    lateness_hours: int = 24

    @property
    def long_over_short(self) -> float:
        return self.window_long / self.window_short

    @property
    def long_over_mid(self) -> float:
        return self.window_long / self.window_mid

    @property
    def mid_over_short(self) -> float:
        return self.window_mid / self.window_short


DEFAULT = RiskConfig()
