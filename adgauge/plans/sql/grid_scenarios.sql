SELECT * FROM daily_scenarios WHERE is_last_day AND purpose = 'grid'
