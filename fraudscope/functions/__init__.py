"""Scalar column expressions (logs, flags, clipped ratios and z-scores)."""

from fraudscope.functions.expr import (clip, div, exact, exact_sum, flag, log1p, normalise_operation, ratio,
                                       sample_std, zscore)

__all__ = ["clip", "div", "exact", "exact_sum", "flag", "log1p", "normalise_operation", "ratio", "sample_std", "zscore"]
