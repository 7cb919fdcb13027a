"""Business constants shared by the operators.

They are defaults only: every operator that depends on one takes it as a
parameter, so a user can run the same code for another shop or date.
"""

from datetime import date

# Date the reports are computed "as of": recency, age and tenure count to it.
AS_OF = date(2026, 6, 30)

# The four canonical sales channels, in dim_channel id order 1..4.
CHANNELS = ("Website", "Mobile App", "Marketplace", "Social Commerce")

# Label of the all-channels slice in channel-sliced reports.
ALL_CHANNELS = "All"

# Order statuses that the reports test for (exact, case-sensitive text).
DELIVERED = "Delivered"
RETURNED = "Returned"

# Months of the festive season (October and November).
FESTIVE_MONTHS = (10, 11)

# Value written for missing city, state or region.
UNKNOWN = "Unknown"

# Segment given to registered customers without a delivered purchase.
NO_PURCHASES = "No Purchases Yet"
