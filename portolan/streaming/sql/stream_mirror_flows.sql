SELECT * FROM mirror_flows
