"""Payment and ledger analytics, implemented as DataFrame transformations.

``transactions`` always means rows that passed ``operators.classify.filter_valid_transactions``,
and ``history`` means both ledgers as combined by ``operators.booking.union_ledgers``. Unless a
function says otherwise, strings are compared exactly and payments are not deduplicated.
"""
