"""Default reporting parameters of the registered jobs.

A job run without explicit parameters validates the December 2025 month end as
first delivered (snapshot ten days after the reporting date).
"""

import datetime as dt

REPORT_DT = dt.date(2025, 12, 31)
SNAPSHOT_DT = dt.date(2026, 1, 10)
# The late re-delivery of the same month end.
LATE_SNAPSHOT_DT = dt.date(2026, 2, 9)
# Reporting entity and period of the payment statistics.
ENTITY = "0999"
PERIOD = "202512"
# Lender number of the reporting bank in large-exposure submissions.
LENDER = "00000001"
