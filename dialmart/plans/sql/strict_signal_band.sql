CASE
    WHEN signal_strength_dbm IS NULL THEN 'Unknown'
    WHEN signal_strength_dbm >= -40 THEN 'Excellent'
    WHEN signal_strength_dbm >= -70 THEN 'Good'
    WHEN signal_strength_dbm >= -100 THEN 'Fair'
    ELSE 'Poor'
END
