"""History and target jobs against their reference SQL, on the sampled and the odd tables."""

from __future__ import annotations

import pytest

from fraudscope.plans import history_jobs as HJ
from fraudscope.plans import reference_sql as R
from fraudscope.plans import target_jobs as TJ
from tests.frames import assert_same, duck

CASES = [
    (HJ.history_scalars, R.HISTORY_SCALARS, ["p_max"]),
    (HJ.fold_history_scalars, R.FOLD_HISTORY_SCALARS, ["cut"]),
    (HJ.ledger_overview, R.LEDGER_OVERVIEW, ["train_rows"]),
    (HJ.ledger_ingest, R.LEDGER_INGEST, ["id"]),
    (HJ.unlabelled_ingest, R.UNLABELLED_INGEST, ["id"]),
    (HJ.split_by_operation, R.SPLIT_BY_OPERATION, ["id"]),
    (HJ.temporal_folds, R.TEMPORAL_FOLDS, ["cut", "id"]),
    (HJ.trailing_window, R.TRAILING_WINDOW, ["w", "id"]),
    (HJ.origin_clean_profile, R.ORIGIN_CLEAN_PROFILE, ["origin_account"]),
    (HJ.dest_clean_profile, R.DEST_CLEAN_PROFILE, ["destination_account"]),
    (HJ.origin_profile, R.ORIGIN_PROFILE, ["origin_account"]),
    (HJ.dest_profile, R.DEST_PROFILE, ["destination_account"]),
    (HJ.counterparty_degree, R.COUNTERPARTY_DEGREE, ["account", "role"]),
    (HJ.origin_risk_profile, R.ORIGIN_RISK_PROFILE, ["origin_account"]),
    (HJ.dest_risk_profile, R.DEST_RISK_PROFILE, ["destination_account"]),
    (HJ.dest_outflow_profile, R.DEST_OUTFLOW_PROFILE, ["destination_account"]),
    (HJ.origin_velocity_long, R.ORIGIN_VELOCITY_LONG, ["origin_account"]),
    (HJ.origin_velocity_short, R.ORIGIN_VELOCITY_SHORT, ["origin_account"]),
    (HJ.dest_velocity_long, R.DEST_VELOCITY_LONG, ["destination_account"]),
    (HJ.dest_velocity_mid, R.DEST_VELOCITY_MID, ["destination_account"]),
    (HJ.dest_velocity_short, R.DEST_VELOCITY_SHORT, ["destination_account"]),
    (HJ.pair_profile, R.PAIR_PROFILE, ["origin_account", "destination_account"]),
    (HJ.dest_label_counts, R.DEST_LABEL_COUNTS, ["destination_account"]),
    (HJ.known_accounts, R.KNOWN_ACCOUNTS, ["account", "role"]),
    (HJ.class_weights, R.CLASS_WEIGHTS, ["cut", "id"]),
    (TJ.receiver_fraud_rate, R.RECEIVER_FRAUD_RATE, ["id"]),
    (TJ.receiver_fraud_rate_loo, R.RECEIVER_FRAUD_RATE_LOO, ["id"]),
    (TJ.riskiest_receivers_new_rows, R.RISKIEST_RECEIVERS_NEW_ROWS, ["id"]),
    (TJ.enrich_pair, R.ENRICH_PAIR, ["id"]),
    (TJ.novelty_flags, R.NOVELTY_FLAGS, ["id"]),
    (TJ.balance_reconciliation, R.BALANCE_RECONCILIATION, ["id"]),
    (TJ.balance_flags, R.BALANCE_FLAGS, ["id"]),
    (TJ.log_magnitudes, R.LOG_MAGNITUDES, ["id"]),
    (TJ.balance_ratios, R.BALANCE_RATIOS, ["id"]),
    (TJ.cold_start_coverage, R.COLD_START_COVERAGE, ["risk_rows"]),
    (HJ.fraud_by_operation, R.FRAUD_BY_OPERATION, ["operation"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql, keys):
    path = f"{data_root}/{folder}"
    assert_same(job(spark, path), duck(path, sql), keys)
