"""Default date parameters for the queries."""

from datetime import date, datetime

# Models, scalers and the initial feature table are built from data before this cutoff.
CUTOFF_DAY = date(2025, 3, 24)
CUTOFF_TIME = datetime(2025, 3, 24)
DRIFT_BASELINE_END = date(2025, 3, 10)
MODEL_RUN_DAY = date(2025, 3, 30)
FLOW_DAY = date(2025, 4, 6)
SECOND_PREDICTION_LOAD = date(2025, 3, 21)
CYCLE_BACKTEST_DAY = date(2025, 3, 9)
FIRST_CALL_BEFORE = datetime(2025, 4, 4)
