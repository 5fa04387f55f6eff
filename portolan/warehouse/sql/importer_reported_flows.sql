SELECT origin, destination, cmd, yr, trade_value FROM mirror_flows WHERE reported_by = 'Import'
