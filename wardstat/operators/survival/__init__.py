"""Time-to-event analysis of right-censored follow-up, measured in whole days.

Daily granularity is what makes these estimators scale: rows are aggregated per day before the shuffle,
and the number of days does not grow with the number of patients. Cox models also support finer-grained
times through ``time_ranges``.
"""
