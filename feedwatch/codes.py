"""Codes that the ingestion service stores in the metadata tables."""

# Feed status.
FEED_ACTIVE = 100003
FEED_INACTIVE = 100004

# Batch status.
BATCH_OPEN = 100011
BATCH_COMPLETED = 100012
BATCH_FAILED = 100013

# Result of triggering a batch's workflow.
TRIGGER_SUCCEEDED = 100014
TRIGGER_FAILED = 100015

# Exception reasons for batches and receipts.
REASON_INVALID_WINDOW = 100016
REASON_DUPLICATE = 100017
REASON_PREVIOUS_WINDOW = 100018
REASON_FUTURE_WINDOW = 100019
REASON_NONE = 100099

# Sentinel key for unmatched records. Joins treat it as an ordinary key.
NO_MATCH_KEY = 999999

# The exception type of the monitor's own alerts, and the target code of the control service.
BUSINESS_EXCEPTION = "Business Exception"
CONTROL_TARGET = "CTRL"

# The only queue service response status that counts as a successful delivery.
HTTP_OK = 200
