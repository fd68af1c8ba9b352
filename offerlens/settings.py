"""Experiment constants, kept as keyword defaults of the operators that use them."""

# Event kinds of the log; any other spelling is of no kind.
RECEIVED = "offer received"
VIEWED = "offer viewed"
COMPLETED = "offer completed"
PURCHASE = "transaction"
OFFER_END = "offer end"

# Sending channels, in the order of the 0/1 flag columns.
CHANNELS = ("web", "mobile", "email", "social")

UNKNOWN_AGE = 118          # profile code for "age unknown"
REFERENCE_DATE = "2019-01-01"
TEST_START_EPOCH_SECONDS = 1546300800  # 2019-01-01 00:00:00 UTC, day 0 of the test
TEST_DAYS = 30             # days 0 to 29
HORIZON = 29.0             # last day an offer's effect may be measured
QUIET_GAP = 4.0            # days without another viewed offer after a treated one
CONTROL_CUTOFF = 5.0       # an account is exposed if it has offer activity before this day
SPEND_WINDOW = 4.0         # days of spend counted after the anchor
TRAIN_SHARE = 70           # percent of accounts in the train split
N_FOLDS = 3
SEED = 42
