"""Fixed word lists shared by several operators."""

# Severity values that count as critical events in a security log (compared lower-cased).
CRITICAL_SEVERITIES = ["critical", "high", "error", "fatal", "severe"]

# Action values that count as blocked traffic in a security log (compared lower-cased).
BLOCK_ACTIONS = ["block", "blocked", "deny", "denied", "drop", "dropped", "reject"]

# Substrings of a lower-cased action that mark a failed login.
FAILED_LOGIN_MARKERS = ["fail", "deny"]

# Placeholder texts that stand for a missing time or group key (compared trimmed, lower-cased).
KEY_PLACEHOLDERS = ["", "none", "null", "nan", "nat"]

# Placeholder texts that make a chart label unusable (compared trimmed, lower-cased).
LABEL_PLACEHOLDERS = ["", "undefined", "null", "nan"]

# Audit statuses that count as failures.
AUDIT_FAILURE_STATUSES = ["FAILURE", "DENIED"]

# Words in an answer that state a claim needing evidence, in reporting order.
RISK_WORDS = [
    "revenue", "profit", "margin", "forecast", "trend", "anomaly", "predicted",
    "projected", "expected", "estimated", "approximate", "likely", "probably",
    "may", "might", "could", "would",
]

# The retail measure columns most operators work over, in reporting order.
RETAIL_MEASURES = ["quantity", "unit_price", "discount", "freight", "revenue", "cost", "profit"]
