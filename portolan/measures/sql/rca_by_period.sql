SELECT end_yr, origin, cmd, trade_value, rca FROM period_advantage
