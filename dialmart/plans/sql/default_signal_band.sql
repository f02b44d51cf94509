CASE
    WHEN signal_strength_dbm IS NULL THEN 'Unknown'
    WHEN signal_strength_dbm >= -70 THEN 'Excellent'
    WHEN signal_strength_dbm >= -90 THEN 'Good'
    WHEN signal_strength_dbm >= -110 THEN 'Fair'
    ELSE 'Poor'
END
